-- The Type 2 change set: inserts, updates and deletes.
WITH f AS (SELECT DISTINCT * FROM customer_changes),
cur AS (
    SELECT * FROM customer_versions
    WHERE is_current AND customer_id IN (
        SELECT customer_id FROM f WHERE change_action = 'DELETE' AND change_is_update AND customer_id IS NOT NULL)
),
u AS (
    SELECT DISTINCT * FROM (
        SELECT customer_id, first_name, last_name, email, street, city, state, country,
               CASE WHEN update_timestamp <= (SELECT max(start_time) FROM cur WHERE cur.customer_id = f.customer_id)
                    THEN TIMESTAMP '2024-01-01 00:00:00' ELSE update_timestamp END AS ts, 'I' AS dml_type
        FROM f WHERE change_action = 'INSERT' AND change_is_update
        UNION ALL
        SELECT customer_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, start_time, 'U' FROM cur
    )
),
upd AS (
    SELECT DISTINCT customer_id, first_name, last_name, email, street, city, state, country, ts AS start_time,
           coalesce((SELECT min(u2.ts) FROM u u2 WHERE u2.customer_id IS NOT DISTINCT FROM u.customer_id AND u2.ts > u.ts),
                    TIMESTAMP '9999-12-31 00:00:00') AS end_time,
           NOT EXISTS (SELECT 1 FROM u u2 WHERE u2.customer_id IS NOT DISTINCT FROM u.customer_id AND u2.ts > u.ts) AS is_current,
           dml_type
    FROM u
),
ins AS (SELECT * FROM f WHERE change_action = 'INSERT' AND NOT change_is_update),
cs AS (
    SELECT DISTINCT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp AS start_time,
       coalesce((SELECT min(i2.update_timestamp) FROM ins i2 WHERE i2.customer_id IS NOT DISTINCT FROM ins.customer_id AND i2.update_timestamp > ins.update_timestamp),
                TIMESTAMP '9999-12-31 00:00:00') AS end_time,
       NOT EXISTS (SELECT 1 FROM ins i2 WHERE i2.customer_id IS NOT DISTINCT FROM ins.customer_id AND i2.update_timestamp > ins.update_timestamp) AS is_current,
       'I' AS dml_type
FROM ins
    UNION
    SELECT * FROM upd
    UNION
    SELECT DISTINCT v.customer_id, NULL::VARCHAR AS first_name, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR,
       v.start_time, TIMESTAMP '2024-01-01 00:00:00' AS end_time, false AS is_current, 'D' AS dml_type
FROM customer_versions v
WHERE v.is_current AND v.customer_id IN (
    SELECT customer_id FROM customer_changes WHERE change_action = 'DELETE' AND NOT change_is_update AND customer_id IS NOT NULL)
)
SELECT * FROM cs

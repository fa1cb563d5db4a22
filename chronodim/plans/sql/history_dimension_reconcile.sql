-- Keys whose current versions after the Type 2 refresh disagree with the dimension.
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
),
merged AS (
    SELECT h.customer_id, h.first_name, h.last_name, h.email, h.street, h.city, h.state, h.country, h.start_time,
           CASE WHEN c.hit THEN c.new_end ELSE h.end_time END AS end_time,
           CASE WHEN c.hit THEN false ELSE h.is_current END AS is_current
    FROM customer_versions h
    LEFT JOIN (SELECT customer_id, start_time, min(end_time) AS new_end, true AS hit FROM cs
               WHERE dml_type IN ('U', 'D') GROUP BY 1, 2) c
      ON c.customer_id = h.customer_id AND c.start_time = h.start_time
    UNION ALL
    SELECT customer_id, first_name, last_name, email, street, city, state, country, start_time, end_time, is_current FROM cs
    WHERE dml_type = 'I' AND NOT EXISTS (
        SELECT 1 FROM customer_versions h WHERE h.customer_id = cs.customer_id AND h.start_time = cs.start_time)
)
, curv AS (SELECT * FROM merged WHERE is_current AND customer_id IS NOT NULL),
dim AS (SELECT * FROM dim_customer WHERE customer_id IS NOT NULL),
dn AS (SELECT customer_id, count(*) AS dim_rows FROM dim GROUP BY 1),
cn AS (SELECT customer_id, count(*) AS current_versions FROM curv GROUP BY 1),
agree AS (
    SELECT DISTINCT d.customer_id FROM dim d JOIN curv c ON c.customer_id = d.customer_id
     AND d.first_name IS NOT DISTINCT FROM c.first_name AND d.last_name IS NOT DISTINCT FROM c.last_name
     AND d.email IS NOT DISTINCT FROM c.email AND d.street IS NOT DISTINCT FROM c.street
     AND d.city IS NOT DISTINCT FROM c.city AND d.state IS NOT DISTINCT FROM c.state
     AND d.country IS NOT DISTINCT FROM c.country
)
SELECT coalesce(dn.customer_id, cn.customer_id) AS customer_id,
       CASE WHEN cn.customer_id IS NULL THEN 'missing_in_history'
            WHEN dn.customer_id IS NULL THEN 'missing_in_dimension'
            ELSE 'different' END AS status,
       coalesce(dn.dim_rows, 0)::BIGINT AS dim_rows, coalesce(cn.current_versions, 0)::BIGINT AS current_versions
FROM dn FULL OUTER JOIN cn ON dn.customer_id = cn.customer_id
WHERE coalesce(dn.customer_id, cn.customer_id) NOT IN (SELECT customer_id FROM agree)

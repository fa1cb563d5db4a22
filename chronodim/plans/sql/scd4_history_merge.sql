-- History after merging the Type 4 change set.
WITH f AS (SELECT DISTINCT * FROM customer_changes),
cs AS (
    SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp AS start_time, TIMESTAMP '9999-12-31 00:00:00' AS end_time,
           true AS is_current, 'I' AS dml_type FROM f WHERE change_action = 'INSERT'
    UNION
    SELECT v.customer_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, v.start_time, TIMESTAMP '2024-01-01 00:00:00', false, 'U'
    FROM customer_versions v WHERE v.is_current AND v.customer_id IN (
        SELECT customer_id FROM f WHERE change_action = 'DELETE' AND change_is_update AND customer_id IS NOT NULL)
    UNION
    SELECT v.customer_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, v.start_time, TIMESTAMP '2024-01-01 00:00:00', false, 'D'
    FROM customer_versions v WHERE v.is_current AND v.customer_id IN (
        SELECT customer_id FROM f WHERE change_action = 'DELETE' AND NOT change_is_update AND customer_id IS NOT NULL)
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
SELECT * FROM merged

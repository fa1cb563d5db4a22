-- The Type 4 change set: every inserted image opens a version; replaced ones close at run time.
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
)
SELECT * FROM cs

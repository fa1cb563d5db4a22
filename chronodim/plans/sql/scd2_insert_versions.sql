-- Plain inserts dated by the key's next strictly later insert.
WITH i AS (SELECT DISTINCT * FROM customer_changes WHERE change_action = 'INSERT' AND NOT change_is_update)
SELECT DISTINCT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp AS start_time,
       coalesce((SELECT min(i2.update_timestamp) FROM i i2 WHERE i2.customer_id IS NOT DISTINCT FROM i.customer_id AND i2.update_timestamp > i.update_timestamp),
                TIMESTAMP '9999-12-31 00:00:00') AS end_time,
       NOT EXISTS (SELECT 1 FROM i i2 WHERE i2.customer_id IS NOT DISTINCT FROM i.customer_id AND i2.update_timestamp > i.update_timestamp) AS is_current,
       'I' AS dml_type
FROM i

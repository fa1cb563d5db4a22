-- Every version valid at 2023-06-30 with its key's latest start.
WITH v AS (
    SELECT * FROM customer_versions
    WHERE customer_id IS NOT NULL
      AND start_time <= TIMESTAMP '2023-06-30 00:00:00'
      AND TIMESTAMP '2023-06-30 00:00:00' < end_time
)
SELECT customer_id, first_name, last_name, email, street, city, state, country, start_time, end_time
FROM v
WHERE start_time = (SELECT max(start_time) FROM v v2 WHERE v2.customer_id = v.customer_id)

-- Customers whose valid version differs between 2023-01-01 and 2023-11-01.
WITH s1 AS (
    SELECT * FROM customer_versions
    WHERE customer_id IS NOT NULL AND start_time <= TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-01-01' < end_time
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_time DESC, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, street ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, country ASC NULLS FIRST) = 1
), s2 AS (
    SELECT * FROM customer_versions
    WHERE customer_id IS NOT NULL AND start_time <= TIMESTAMP '2023-11-01' AND TIMESTAMP '2023-11-01' < end_time
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_time DESC, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, street ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, country ASC NULLS FIRST) = 1
)
SELECT coalesce(s1.customer_id, s2.customer_id) AS customer_id,
       CASE WHEN s1.customer_id IS NULL THEN 'added' WHEN s2.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
       s1.email AS email_t1, s2.email AS email_t2, s1.city AS city_t1, s2.city AS city_t2
FROM s1 FULL OUTER JOIN s2 ON s1.customer_id = s2.customer_id
WHERE s1.customer_id IS NULL OR s2.customer_id IS NULL
   OR s1.first_name IS DISTINCT FROM s2.first_name OR s1.last_name IS DISTINCT FROM s2.last_name
   OR s1.email IS DISTINCT FROM s2.email OR s1.street IS DISTINCT FROM s2.street
   OR s1.city IS DISTINCT FROM s2.city OR s1.state IS DISTINCT FROM s2.state
   OR s1.country IS DISTINCT FROM s2.country

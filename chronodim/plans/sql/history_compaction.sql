-- Runs of consecutive versions with identical attributes merged into one.
WITH h AS (SELECT DISTINCT * FROM customer_versions WHERE customer_id IS NOT NULL),
p AS (
    SELECT *, row_number() OVER w AS pos,
           CASE WHEN row_number() OVER w = 1 THEN 1
                WHEN first_name IS NOT DISTINCT FROM lag(first_name) OVER w AND last_name IS NOT DISTINCT FROM lag(last_name) OVER w
                 AND email IS NOT DISTINCT FROM lag(email) OVER w AND street IS NOT DISTINCT FROM lag(street) OVER w
                 AND city IS NOT DISTINCT FROM lag(city) OVER w AND state IS NOT DISTINCT FROM lag(state) OVER w
                 AND country IS NOT DISTINCT FROM lag(country) OVER w THEN 0 ELSE 1 END AS new_run
    FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY start_time ASC NULLS FIRST, end_time ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, street ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, country ASC NULLS FIRST, is_current ASC NULLS FIRST)
),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY customer_id ORDER BY pos) AS run FROM p)
SELECT customer_id, first(first_name) AS first_name, first(last_name) AS last_name, first(email) AS email,
       first(street) AS street, first(city) AS city, first(state) AS state, first(country) AS country,
       arg_min_null(start_time, pos) AS start_time, arg_max_null(end_time, pos) AS end_time, arg_max_null(is_current, pos) AS is_current
FROM r GROUP BY customer_id, run

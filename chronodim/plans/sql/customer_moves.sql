-- Consecutive versions where city, state or country changed.
WITH h AS (SELECT DISTINCT * FROM customer_versions WHERE customer_id IS NOT NULL),
p AS (
    SELECT *, row_number() OVER w AS pos,
           lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email,
           lag(street) OVER w AS p_street, lag(city) OVER w AS p_city, lag(state) OVER w AS p_state, lag(country) OVER w AS p_country
    FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY start_time ASC NULLS FIRST, end_time ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, street ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, country ASC NULLS FIRST, is_current ASC NULLS FIRST)
)
SELECT customer_id, start_time AS moved_at, p_city AS from_city, city AS to_city, p_state AS from_state, state AS to_state,
       p_country AS from_country, country AS to_country
FROM p WHERE pos > 1 AND (city IS DISTINCT FROM p_city OR state IS DISTINCT FROM p_state OR country IS DISTINCT FROM p_country)

-- Attribute changes between consecutive versions per month and column.
WITH h AS (SELECT DISTINCT * FROM customer_versions WHERE customer_id IS NOT NULL),
p AS (
    SELECT *, row_number() OVER w AS pos,
           lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email,
           lag(street) OVER w AS p_street, lag(city) OVER w AS p_city, lag(state) OVER w AS p_state, lag(country) OVER w AS p_country
    FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY start_time ASC NULLS FIRST, end_time ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, street ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, country ASC NULLS FIRST, is_current ASC NULLS FIRST)
)
SELECT change_month, column_name, count(*)::BIGINT AS changes FROM (
    SELECT strftime(start_time, '%Y-%m') AS change_month, unnest(list_filter([
        CASE WHEN first_name IS DISTINCT FROM p_first_name THEN 'first_name' END,
        CASE WHEN last_name IS DISTINCT FROM p_last_name THEN 'last_name' END,
        CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
        CASE WHEN street IS DISTINCT FROM p_street THEN 'street' END,
        CASE WHEN city IS DISTINCT FROM p_city THEN 'city' END,
        CASE WHEN state IS DISTINCT FROM p_state THEN 'state' END,
        CASE WHEN country IS DISTINCT FROM p_country THEN 'country' END], lambda x: x IS NOT NULL)) AS column_name
    FROM p WHERE pos > 1
) GROUP BY ALL

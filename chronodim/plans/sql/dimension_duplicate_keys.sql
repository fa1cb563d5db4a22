-- Keys stored more than once, and the NULL key.
SELECT customer_id, count(*)::BIGINT AS rows, count(DISTINCT (first_name, last_name, email, street, city, state, country))::BIGINT AS variants, max(update_timestamp) AS latest_update
FROM dim_customer GROUP BY 1 HAVING count(*) > 1 OR customer_id IS NULL

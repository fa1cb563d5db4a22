-- The version valid between every two neighbouring bounds of a customer, with
-- neighbours that hold the same version joined again.
WITH v AS (
    SELECT DISTINCT customer_id, first_name, last_name, email, street, city, state, country, start_time, end_time FROM customer_versions
    WHERE customer_id IS NOT NULL AND end_time > start_time
),
bounds AS (SELECT customer_id, start_time AS t FROM v UNION SELECT customer_id, end_time FROM v),
spans AS (SELECT customer_id, t, lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS u FROM bounds),
valid AS (
    SELECT v.*, s.t, s.u FROM spans s JOIN v ON v.customer_id = s.customer_id AND v.start_time <= s.t AND s.t < v.end_time
    QUALIFY row_number() OVER (PARTITION BY s.customer_id, s.t ORDER BY v.start_time DESC, v.first_name NULLS FIRST, v.last_name NULLS FIRST, v.email NULLS FIRST, v.street NULLS FIRST, v.city NULLS FIRST, v.state NULLS FIRST, v.country NULLS FIRST) = 1
),
marked AS (
    SELECT *, coalesce(lag(u) OVER w = t AND lag((first_name, last_name, email, street, city, state, country, start_time)) OVER w IS NOT DISTINCT FROM (first_name, last_name, email, street, city, state, country, start_time), false) AS goes_on
    FROM valid WINDOW w AS (PARTITION BY customer_id ORDER BY t)
),
runs AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY customer_id ORDER BY t) AS run FROM marked)
SELECT customer_id, first_name, last_name, email, street, city, state, country, min(t), max(u), max(u) = TIMESTAMP '9999-12-31 00:00:00'
FROM runs GROUP BY customer_id, run, first_name, last_name, email, street, city, state, country

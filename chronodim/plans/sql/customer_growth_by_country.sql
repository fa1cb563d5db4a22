-- Where every customer lives at the turn of every month, compared from turn to turn.
WITH turns AS (SELECT unnest(generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2030-01-01', INTERVAL 1 MONTH)) AS t),
homes AS (
  SELECT customer_id, t, country FROM turns JOIN customer_versions v ON start_time <= t AND t < end_time
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, t ORDER BY start_time DESC, first_name NULLS FIRST, last_name NULLS FIRST,
          email NULLS FIRST, street NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST) = 1
),
months AS (
  SELECT coalesce(a.t, b.t - INTERVAL 1 MONTH) AS m, a.customer_id IS NOT NULL AS was, b.customer_id IS NOT NULL AS is_there,
         a.country AS c0, b.country AS c1
  FROM homes a FULL JOIN homes b ON a.customer_id = b.customer_id AND b.t = a.t + INTERVAL 1 MONTH
  WHERE coalesce(a.t, b.t - INTERVAL 1 MONTH) < TIMESTAMP '2030-01-01'
),
sides AS (
  SELECT m, c1 AS country, (NOT was)::INT AS joined, (was AND c0 IS DISTINCT FROM c1)::INT AS moved_in, 0 AS moved_out, 0 AS lost, 1 AS n FROM months WHERE is_there
  UNION ALL
  SELECT m, c0, 0, 0, (is_there AND c0 IS DISTINCT FROM c1)::INT, (NOT is_there)::INT, 0 FROM months WHERE was
)
SELECT strftime(m, '%Y-%m') AS month, country, sum(joined)::BIGINT, sum(moved_in)::BIGINT, sum(moved_out)::BIGINT, sum(lost)::BIGINT, sum(n)::BIGINT
FROM sides GROUP BY m, country HAVING sum(joined + moved_in + moved_out + lost) > 0

-- Country at purchase time against the current country.
WITH f AS (SELECT DISTINCT * FROM purchase_facts),
m AS (
    SELECT f.purchase_id, v.*,
           row_number() OVER (
               PARTITION BY f.purchase_id
               ORDER BY v.start_time DESC,
                        v.first_name ASC NULLS FIRST, v.last_name ASC NULLS FIRST,
                        v.email ASC NULLS FIRST, v.street ASC NULLS FIRST,
                        v.city ASC NULLS FIRST, v.state ASC NULLS FIRST,
                        v.country ASC NULLS FIRST) AS rn
    FROM f JOIN customer_versions v
      ON v.customer_id = f.customer_id
     AND v.start_time <= f.purchased_at AND f.purchased_at < v.end_time
),
a AS (
    SELECT f.*, m.purchase_id IS NOT NULL AS attributed, m.city AS v_city, m.state AS v_state,
           m.country AS v_country, m.start_time AS v_start, m.customer_id AS v_customer
    FROM f LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (purchase_id)
),
cur AS (
    SELECT customer_id, country FROM customer_versions WHERE is_current AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_time DESC,
        first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST, street ASC NULLS FIRST,
        city ASC NULLS FIRST, state ASC NULLS FIRST, country ASC NULLS FIRST) = 1
)
SELECT a.v_country AS country_then, cur.country AS country_now, a.v_country IS DISTINCT FROM cur.country AS changed,
       count(*)::BIGINT AS purchases, sum(a.amount)::DECIMAL(22, 2) AS revenue
FROM a LEFT JOIN cur ON cur.customer_id = a.customer_id
WHERE a.attributed GROUP BY ALL

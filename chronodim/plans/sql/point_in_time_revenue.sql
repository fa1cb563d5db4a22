-- Revenue by the city valid at purchase time, by brute force over all
-- (purchase, valid version) pairs. Used as an independent check.
WITH f AS (
    SELECT * FROM purchase_facts
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at) = 1
),
m AS (
    SELECT f.purchase_id, v.city,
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
)
SELECT CASE WHEN m.purchase_id IS NOT NULL THEN m.city END AS city,
       m.purchase_id IS NOT NULL AS attributed,
       count(*)::BIGINT AS purchases,
       sum(f.amount)::DECIMAL(22, 2) AS revenue
FROM f LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (purchase_id)
GROUP BY ALL

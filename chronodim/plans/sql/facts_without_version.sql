-- Purchases no version covers, with the reason.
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
)
SELECT purchase_id, customer_id, purchased_at,
       CASE WHEN NOT EXISTS (SELECT 1 FROM customer_versions v WHERE v.customer_id = a.customer_id) THEN 'unknown_customer'
            WHEN purchased_at < (SELECT min(start_time) FROM customer_versions v WHERE v.customer_id = a.customer_id)
                 THEN 'before_first_version'
            ELSE 'gap' END AS reason
FROM a WHERE customer_id IS NOT NULL AND NOT attributed

-- Purchases made exactly at a version start or end of their customer.
WITH f AS (SELECT DISTINCT * FROM purchase_facts WHERE customer_id IS NOT NULL),
b AS (
    SELECT f.purchase_id, f.customer_id, f.purchased_at,
           bool_or(v.start_time = f.purchased_at) AS s, bool_or(v.end_time = f.purchased_at) AS e
    FROM f JOIN customer_versions v ON v.customer_id = f.customer_id
    GROUP BY ALL
)
SELECT purchase_id, customer_id, purchased_at,
       CASE WHEN s AND e THEN 'both' WHEN s THEN 'start' ELSE 'end' END AS boundary
FROM b WHERE s OR e

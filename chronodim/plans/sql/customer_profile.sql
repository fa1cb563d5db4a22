-- Every customer of the three tables, looked up in each.
WITH ids AS (SELECT customer_id FROM dim_customer UNION SELECT customer_id FROM customer_versions UNION SELECT customer_id FROM purchase_facts),
d AS (SELECT * FROM dim_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_timestamp DESC NULLS LAST,
      first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, street NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST) = 1),
v AS (SELECT customer_id, count(*) AS versions, min(start_time) AS first_seen FROM (SELECT DISTINCT * FROM customer_versions) GROUP BY ALL),
p AS (SELECT customer_id, count(*) AS purchases, sum(amount) AS revenue, max(purchased_at) AS last_purchase
      FROM (SELECT DISTINCT ON (purchase_id) * FROM purchase_facts) GROUP BY ALL)
SELECT customer_id, d.customer_id IS NOT NULL AS in_dimension, email, city, country, update_timestamp AS last_change,
       coalesce(versions, 0) AS versions, first_seen, coalesce(purchases, 0) AS purchases, coalesce(revenue, 0)::DECIMAL(22, 2) AS revenue, last_purchase
FROM ids LEFT JOIN d USING (customer_id) LEFT JOIN v USING (customer_id) LEFT JOIN p USING (customer_id)
WHERE customer_id IS NOT NULL

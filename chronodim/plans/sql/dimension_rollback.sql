-- Rows that no pending insert explains, and deleted rows that no earlier commit inserted.
WITH f AS (SELECT DISTINCT * FROM customer_changes),
i AS (SELECT * FROM f WHERE change_action = 'INSERT')
SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp FROM dim_customer d
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.customer_id IS NOT DISTINCT FROM d.customer_id
                  AND i.update_timestamp IS NOT DISTINCT FROM d.update_timestamp)
UNION ALL
SELECT customer_id, first_name, last_name, email, street, city, state, country, update_timestamp FROM f d
WHERE change_action = 'DELETE'
  AND NOT EXISTS (SELECT 1 FROM i WHERE i.customer_id IS NOT DISTINCT FROM d.customer_id
                  AND i.update_timestamp IS NOT DISTINCT FROM d.update_timestamp AND i.commit_time < d.commit_time)

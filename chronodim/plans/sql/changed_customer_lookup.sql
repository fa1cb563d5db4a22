-- Every stored row of a customer that the pending feed names, with the table it stands in.
WITH changed AS (SELECT DISTINCT customer_id FROM customer_changes WHERE customer_id IS NOT NULL)
SELECT 'dimension' AS found_in, customer_id, first_name, last_name, email, street, city, state, country,
       update_timestamp AS valid_from, NULL AS end_time, NULL AS is_current,
       NULL AS change_action, NULL AS change_is_update, NULL AS commit_time
FROM dim_customer SEMI JOIN changed USING (customer_id)
UNION ALL
SELECT 'history', customer_id, first_name, last_name, email, street, city, state, country,
       start_time, end_time, is_current, NULL, NULL, NULL
FROM customer_versions SEMI JOIN changed USING (customer_id)
UNION ALL
SELECT 'feed', customer_id, first_name, last_name, email, street, city, state, country,
       update_timestamp, NULL, NULL, change_action, change_is_update, commit_time
FROM customer_changes SEMI JOIN changed USING (customer_id)

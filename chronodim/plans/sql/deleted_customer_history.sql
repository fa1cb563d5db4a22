-- All versions of customers with a plain delete in the feed.
SELECT * FROM customer_versions WHERE customer_id IN (
    SELECT customer_id FROM customer_changes
    WHERE change_action = 'DELETE' AND NOT change_is_update AND customer_id IS NOT NULL)

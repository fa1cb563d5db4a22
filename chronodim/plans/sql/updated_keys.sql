-- Keys with an old image in the feed.
SELECT customer_id, count(*)::BIGINT AS before_images
FROM (SELECT DISTINCT * FROM customer_changes)
WHERE change_action = 'DELETE' AND change_is_update AND customer_id IS NOT NULL GROUP BY 1

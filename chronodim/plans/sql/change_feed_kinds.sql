-- The feed by kind of change.
WITH f AS (SELECT DISTINCT * FROM customer_changes),
k AS (SELECT *, CASE WHEN change_action = 'INSERT' AND NOT change_is_update THEN 'insert'
                     WHEN change_action = 'INSERT' AND change_is_update THEN 'after_image'
                     WHEN change_action = 'DELETE' AND change_is_update THEN 'before_image'
                     WHEN change_action = 'DELETE' AND NOT change_is_update THEN 'delete' END AS kind FROM f)
SELECT kind, count(*)::BIGINT AS rows, count(DISTINCT customer_id)::BIGINT AS distinct_keys,
       min(commit_time) AS first_commit, max(commit_time) AS last_commit
FROM k WHERE kind IS NOT NULL GROUP BY 1

-- Failed runs by task and message with the task's longest failure streak.
WITH o AS (
    SELECT *, sum(CASE WHEN state = 'FAILED' THEN 0 ELSE 1 END)
              OVER (PARTITION BY schema_name, task_name ORDER BY scheduled_time, run_id) AS island
    FROM task_runs
),
s AS (
    SELECT schema_name, task_name, max(n) AS longest_streak FROM (
        SELECT schema_name, task_name, island, count(*) AS n FROM o WHERE state = 'FAILED' GROUP BY ALL
    ) GROUP BY ALL
)
SELECT f.schema_name, f.task_name, f.error_message, count(*)::BIGINT AS failures,
       min(f.scheduled_time) AS first_failed, max(f.scheduled_time) AS last_failed, any_value(s.longest_streak)::BIGINT AS longest_streak
FROM task_runs f JOIN s USING (schema_name, task_name)
WHERE f.state = 'FAILED' GROUP BY f.schema_name, f.task_name, f.error_message

-- Runs by outcome, durations and last success per task.
SELECT schema_name, task_name, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED')::BIGINT AS succeeded,
       count(*) FILTER (WHERE state = 'FAILED')::BIGINT AS failed,
       count(*) FILTER (WHERE state = 'SKIPPED')::BIGINT AS skipped,
       count(*) FILTER (WHERE state = 'CANCELLED')::BIGINT AS cancelled,
       avg(date_diff('microsecond', query_start_time, completed_time) / 1e6) AS avg_duration_seconds,
       max(date_diff('microsecond', query_start_time, completed_time) / 1e6) AS max_duration_seconds,
       max(completed_time) FILTER (WHERE state = 'SUCCEEDED') AS last_success
FROM task_runs GROUP BY ALL

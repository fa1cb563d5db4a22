-- Scheduled runs with whole seconds until due.
SELECT run_id,
       date_diff('second', date_trunc('second', TIMESTAMP '2024-12-31 23:58:00'), date_trunc('second', scheduled_time))::BIGINT AS next_run_seconds,
       scheduled_time, task_name, schema_name, state
FROM task_runs WHERE state = 'SCHEDULED'

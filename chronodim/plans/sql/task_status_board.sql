-- Where every task stands, one row for each.
WITH s AS (
    SELECT schema_name, task_name, run_id, scheduled_time FROM task_runs WHERE state = 'SUCCEEDED'
    QUALIFY row_number() OVER (PARTITION BY schema_name, task_name ORDER BY scheduled_time DESC, run_id DESC) = 1
),
c AS (
    SELECT schema_name, task_name, completed_time, state FROM task_runs WHERE completed_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY schema_name, task_name ORDER BY completed_time DESC, run_id DESC) = 1
),
t AS (
    SELECT r.schema_name, r.task_name, min(r.scheduled_time) FILTER (r.state = 'SCHEDULED') AS due,
           count(*) FILTER (r.state = 'EXECUTING') AS executing,
           count(*) FILTER (r.state = 'FAILED' AND (s.run_id IS NULL OR r.scheduled_time > s.scheduled_time
                            OR (r.scheduled_time = s.scheduled_time AND r.run_id > s.run_id))) AS failures
    FROM task_runs r LEFT JOIN s USING (schema_name, task_name) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY c.completed_time DESC NULLS FIRST, schema_name, task_name), schema_name, task_name,
       date_diff('second', TIMESTAMP '2024-12-31 23:58:00', date_trunc('second', due)), executing,
       c.completed_time, c.state, failures
FROM t LEFT JOIN c USING (schema_name, task_name)

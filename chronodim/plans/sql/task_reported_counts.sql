-- Counts reported by successful Type 1 loads, summed per schema and day.
SELECT schema_name, scheduled_time::DATE AS run_date, count(*)::BIGINT AS runs,
       sum(regexp_extract(return_value, '(\d+) rows updated', 1)::BIGINT)::BIGINT AS rows_updated,
       sum(regexp_extract(return_value, '(\d+) rows inserted', 1)::BIGINT)::BIGINT AS rows_inserted
FROM task_runs
WHERE state = 'SUCCEEDED' AND task_name = 'type1_load'
  AND regexp_matches(return_value, '(\d+) rows updated') AND regexp_matches(return_value, '(\d+) rows inserted')
GROUP BY ALL

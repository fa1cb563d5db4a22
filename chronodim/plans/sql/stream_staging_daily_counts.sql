-- Daily counts of staged lines (copies once), distinct customers, NULL keys and files.
SELECT file_time::DATE AS file_date, count(*)::BIGINT AS rows,
       count(DISTINCT customer_id)::BIGINT AS distinct_customers,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_key_rows,
       count(DISTINCT source_file)::BIGINT AS files
FROM (SELECT DISTINCT ON (source_file, file_time, line_no) * FROM staged_customers)
GROUP BY 1

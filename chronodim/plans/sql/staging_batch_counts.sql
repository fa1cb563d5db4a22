-- Rows, NULL keys, distinct keys and rows of repeated keys per loaded file.
WITH s AS (SELECT DISTINCT ON (source_file, file_time, line_no) * FROM staged_customers),
k AS (SELECT source_file, file_time, customer_id, count(*) AS n FROM s GROUP BY ALL)
SELECT source_file, file_time, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0)::BIGINT AS null_key_rows,
       count(customer_id)::BIGINT AS distinct_keys,
       coalesce(sum(n) FILTER (WHERE customer_id IS NOT NULL AND n > 1), 0)::BIGINT AS duplicate_key_rows
FROM k GROUP BY ALL

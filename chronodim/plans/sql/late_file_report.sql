-- Staged files that arrived more than an hour after the time in their name.
WITH b AS (
    SELECT DISTINCT source_file, file_time,
           try_strptime(regexp_extract_all(source_file, 'customer_(\d{14})', 1)[-1], '%Y%m%d%H%M%S') AS name_time
    FROM staged_customers
),
n AS (SELECT * FROM b WHERE name_time IS NOT NULL)
SELECT source_file, file_time, name_time,
       trunc(date_diff('microsecond', name_time, file_time) / 1000000)::BIGINT AS delay_seconds,
       EXISTS (SELECT 1 FROM n n2 WHERE n2.name_time > n.name_time AND n2.file_time < n.file_time) AS out_of_order
FROM n WHERE trunc(date_diff('microsecond', name_time, file_time) / 1000000) > 3600

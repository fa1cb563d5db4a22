-- Every kept staged row as a version ending at the key's next later arrival.
WITH s AS (SELECT DISTINCT ON (source_file, file_time, line_no) * FROM staged_customers WHERE customer_id IS NOT NULL),
kept AS (SELECT * FROM s QUALIFY line_no = max(line_no) OVER (PARTITION BY source_file, file_time, customer_id))
SELECT customer_id, first_name, last_name, email, street, city, state, country, file_time AS start_time,
       coalesce((SELECT min(k2.file_time) FROM kept k2 WHERE k2.customer_id = kept.customer_id AND k2.file_time > kept.file_time),
                TIMESTAMP '9999-12-31 00:00:00') AS end_time,
       NOT EXISTS (SELECT 1 FROM kept k2 WHERE k2.customer_id = kept.customer_id AND k2.file_time > kept.file_time) AS is_current
FROM kept

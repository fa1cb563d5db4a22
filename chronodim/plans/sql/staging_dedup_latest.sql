-- Last line per key and file batch, plus every NULL-key row.
WITH s AS (SELECT DISTINCT ON (source_file, file_time, line_no) * FROM staged_customers)
SELECT customer_id, first_name, last_name, email, street, city, state, country, source_file, line_no, file_time FROM s
WHERE customer_id IS NULL
   OR line_no = (SELECT max(line_no) FROM s s2 WHERE s2.source_file = s.source_file
                 AND s2.file_time = s.file_time AND s2.customer_id = s.customer_id)

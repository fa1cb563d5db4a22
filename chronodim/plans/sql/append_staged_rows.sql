-- Stored rows plus every staged line, stamped with its arrival.
SELECT * FROM dim_customer
UNION ALL
SELECT customer_id, first_name, last_name, email, street, city, state, country, file_time FROM (SELECT DISTINCT ON (source_file, file_time, line_no) * FROM staged_customers)

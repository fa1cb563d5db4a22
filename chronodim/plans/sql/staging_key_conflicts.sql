-- Keys repeated in one file batch with differing attribute tuples.
WITH s AS (SELECT DISTINCT ON (source_file, file_time, line_no) * FROM staged_customers WHERE customer_id IS NOT NULL)
SELECT source_file, file_time, customer_id, count(*)::BIGINT AS rows,
       count(DISTINCT (first_name, last_name, email, street, city, state, country))::BIGINT AS variants, max(line_no) AS last_line
FROM s GROUP BY ALL HAVING count(DISTINCT (first_name, last_name, email, street, city, state, country)) > 1

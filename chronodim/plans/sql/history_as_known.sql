-- At every arrival the customer's whole history is built anew; equal neighbours in arrival order are one row.
WITH s AS (
  SELECT DISTINCT ON (source_file, file_time, line_no) *,
         try_strptime(list_last(regexp_extract_all(source_file, 'customer_(\d{14})', 1)), '%Y%m%d%H%M%S') AS valid_from
  FROM staged_customers WHERE customer_id IS NOT NULL),
named AS (SELECT * FROM s WHERE valid_from IS NOT NULL),
arrivals AS (SELECT DISTINCT customer_id, file_time AS known_from FROM named),
held AS (
  SELECT * FROM named JOIN arrivals USING (customer_id) WHERE file_time <= known_from
  QUALIFY row_number() OVER (PARTITION BY customer_id, known_from, valid_from
                             ORDER BY file_time DESC, source_file DESC, line_no DESC) = 1),
versions AS (
  SELECT customer_id, known_from, valid_from, row(first_name, last_name, email, street, city, state, country) AS v,
         first_name, last_name, email, street, city, state, country,
         coalesce(lead(valid_from) OVER (PARTITION BY customer_id, known_from ORDER BY valid_from),
                  TIMESTAMP '9999-12-31 00:00:00') AS valid_to
  FROM held),
changes AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY customer_id, valid_from ORDER BY known_from)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w OR valid_to <> lag(valid_to) OVER w)
SELECT customer_id, first_name, last_name, email, street, city, state, country, valid_from, valid_to, known_from,
       coalesce(lead(known_from) OVER (PARTITION BY customer_id, valid_from ORDER BY known_from),
                TIMESTAMP '9999-12-31 00:00:00') AS known_to
FROM changes

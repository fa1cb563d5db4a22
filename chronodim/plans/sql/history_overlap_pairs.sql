-- Pairs of versions of one customer with a.start < b.start < a.end.
WITH h AS (SELECT DISTINCT * FROM customer_versions WHERE customer_id IS NOT NULL)
SELECT a.customer_id, a.start_time AS start_a, a.end_time AS end_a, b.start_time AS start_b, b.end_time AS end_b,
       date_diff('second', b.start_time, least(a.end_time, b.end_time))::BIGINT AS overlap_seconds
FROM h a JOIN h b ON a.customer_id = b.customer_id
WHERE a.start_time < b.start_time AND a.end_time > b.start_time AND b.end_time IS NOT NULL

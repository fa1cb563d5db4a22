-- Keys with several current versions, overlapping pairs, open-but-not-current or bad intervals.
WITH h AS (SELECT DISTINCT * FROM customer_versions WHERE customer_id IS NOT NULL),
hn AS (SELECT *, row_number() OVER () AS rid FROM h),
ov AS (
    SELECT a.customer_id, count(*) AS overlaps
    FROM hn a JOIN hn b ON a.customer_id = b.customer_id AND a.rid < b.rid
    WHERE a.start_time < b.end_time AND b.start_time < a.end_time
      AND a.end_time > a.start_time AND b.end_time > b.start_time
    GROUP BY 1
),
k AS (
    SELECT customer_id,
           count(*) FILTER (WHERE is_current)::BIGINT AS current_versions,
           count(*) FILTER (WHERE end_time = TIMESTAMP '9999-12-31 00:00:00' AND is_current IS NOT TRUE)::BIGINT AS open_not_current,
           count(*) FILTER (WHERE start_time IS NULL OR end_time IS NULL OR end_time <= start_time)::BIGINT AS bad_intervals
    FROM h GROUP BY 1
)
SELECT k.customer_id, k.current_versions, coalesce(ov.overlaps, 0)::BIGINT AS overlaps, k.open_not_current, k.bad_intervals
FROM k LEFT JOIN ov USING (customer_id)
WHERE k.current_versions > 1 OR coalesce(ov.overlaps, 0) > 0 OR k.open_not_current > 0 OR k.bad_intervals > 0

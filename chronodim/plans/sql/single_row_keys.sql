-- Keys stored exactly once.
SELECT customer_id, count(*)::BIGINT AS row_count FROM dim_customer GROUP BY 1 HAVING count(*) = 1

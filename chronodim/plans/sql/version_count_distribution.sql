-- Customers by number of distinct history rows.
SELECT versions, count(*)::BIGINT AS customers FROM (
    SELECT customer_id, count(*)::BIGINT AS versions
    FROM (SELECT DISTINCT * FROM customer_versions WHERE customer_id IS NOT NULL) GROUP BY 1
) GROUP BY 1

-- Rows closing current versions of deleted keys at run time.
SELECT DISTINCT v.customer_id, NULL::VARCHAR AS first_name, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR,
       v.start_time, TIMESTAMP '2024-01-01 00:00:00' AS end_time, false AS is_current, 'D' AS dml_type
FROM customer_versions v
WHERE v.is_current AND v.customer_id IN (
    SELECT customer_id FROM customer_changes WHERE change_action = 'DELETE' AND NOT change_is_update AND customer_id IS NOT NULL)

-- Current versions only; NULL or false flags are left out.
SELECT * FROM customer_versions WHERE is_current

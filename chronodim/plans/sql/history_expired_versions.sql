-- Expired versions only; NULL or true flags are left out.
SELECT * FROM customer_versions WHERE NOT is_current

-- Emails trimmed and lower-cased, nothing else changed.
SELECT customer_id, first_name, last_name, lower(trim(email)) AS email, street, city, state, country, update_timestamp
FROM dim_customer

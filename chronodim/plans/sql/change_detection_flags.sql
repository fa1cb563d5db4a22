-- Each staged row against each stored row of its key under three change rules.
WITH s AS (SELECT DISTINCT ON (source_file, file_time, line_no) * FROM staged_customers WHERE customer_id IS NOT NULL)
SELECT s.source_file, s.file_time, s.line_no, s.customer_id, d.update_timestamp AS dim_update_timestamp,
       coalesce(d.first_name <> s.first_name, false)
       OR coalesce(d.last_name <> s.last_name, false)
       OR coalesce(d.email <> s.email, false)
       OR coalesce(d.street <> s.street, false)
       OR coalesce(d.city <> s.city, false)
       OR coalesce(d.state <> s.state, false)
       OR coalesce(d.country <> s.country, false) AS strict_changed,
       coalesce(d.first_name, '') <> coalesce(s.first_name, '') OR coalesce(d.last_name, '') <> coalesce(s.last_name, '')
       OR coalesce(d.email, '') <> coalesce(s.email, '') OR coalesce(d.street, '') <> coalesce(s.street, '')
       OR coalesce(d.city, '') <> coalesce(s.city, '') OR coalesce(d.state, '') <> coalesce(s.state, '')
       OR coalesce(d.country, '') <> coalesce(s.country, '') AS blank_changed,
       d.first_name IS DISTINCT FROM s.first_name OR d.last_name IS DISTINCT FROM s.last_name
       OR d.email IS DISTINCT FROM s.email OR d.street IS DISTINCT FROM s.street OR d.city IS DISTINCT FROM s.city
       OR d.state IS DISTINCT FROM s.state OR d.country IS DISTINCT FROM s.country AS null_safe_changed
FROM s JOIN dim_customer d ON d.customer_id = s.customer_id

-- Guest placeholder rows removed; unknown conditions keep the row.
SELECT * FROM dim_customer WHERE NOT coalesce(customer_id = 0 AND first_name = 'Guest', false)

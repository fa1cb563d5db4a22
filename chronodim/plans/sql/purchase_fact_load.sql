-- One row per purchase, channel normalised, refunds and late arrivals flagged.
SELECT purchase_id, customer_id, purchased_at, recorded_at, amount,
       CASE WHEN channel IS NULL OR lower(trim(channel)) = '' THEN 'unknown' ELSE lower(trim(channel)) END AS channel,
       amount < 0 AS is_refund,
       date_diff('microsecond', purchased_at, recorded_at) > 86400000000 AS late
FROM (SELECT DISTINCT * FROM purchase_facts)

-- Late arrivals and the longest delay per purchase month.
SELECT strftime(purchased_at, '%Y-%m') AS purchase_month, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE date_diff('microsecond', purchased_at, recorded_at) > 86400000000)::BIGINT AS late,
       max(trunc(date_diff('microsecond', purchased_at, recorded_at) / 1000000))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM purchase_facts) GROUP BY 1

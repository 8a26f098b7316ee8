SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, store_id,
       sum(quantity * unit_price) AS total_revenue,
       sum(quantity)::BIGINT AS total_units,
       count(*) AS transaction_count
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start FROM opening)
WHERE event_ts IS NOT NULL
GROUP BY window_start, store_id

WITH placed AS (
    SELECT * REPLACE (time_bucket(to_minutes(window_minutes), event_ts) AS window_start)
    FROM (SELECT *, unnest([5, 60, 1440]) AS window_minutes FROM live)
)
SELECT window_minutes, window_start, grouping(store_id) = 1 AS all_stores, store_id,
       sum(quantity * unit_price) AS total_revenue,
       sum(quantity)::BIGINT AS total_units,
       count(*) AS transaction_count
FROM placed
GROUP BY window_minutes, window_start, ROLLUP (store_id)

WITH covered AS (
    SELECT store_id, quantity, unit_price,
           unnest(generate_series(
               live.window_start - INTERVAL 55 MINUTE, live.window_start, INTERVAL 5 MINUTE))
               AS window_start
    FROM live
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, store_id,
       sum(quantity * unit_price) AS total_revenue,
       sum(quantity)::BIGINT AS total_units,
       count(*) AS transaction_count
FROM covered
GROUP BY window_start, store_id

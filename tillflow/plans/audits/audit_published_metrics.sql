WITH expected AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end, store_id,
           round(sum(quantity * unit_price), 2) AS revenue, sum(quantity)::BIGINT AS units,
           count(*) AS sales, true AS present
    FROM opening WHERE event_ts IS NOT NULL GROUP BY ALL
), published AS (
    SELECT timezone('UTC', window_start) AS window_start,
           timezone('UTC', window_end) AS window_end, store_id,
           round(sum(total_revenue), 2) AS revenue, sum(total_units)::BIGINT AS units,
           sum(transaction_count)::BIGINT AS sales, true AS present
    FROM published_metrics GROUP BY ALL
)
SELECT coalesce(e.window_start, p.window_start) AS window_start,
       coalesce(e.window_end, p.window_end) AS window_end,
       coalesce(e.store_id, p.store_id) AS store_id,
       CASE WHEN p.present IS NULL THEN 'missing' WHEN e.present IS NULL THEN 'surplus'
            ELSE 'stale' END AS finding,
       e.revenue AS expected_revenue, p.revenue AS published_revenue,
       e.units AS expected_units, p.units AS published_units,
       e.sales AS expected_count, p.sales AS published_count
FROM expected AS e FULL JOIN published AS p
    ON e.window_start = p.window_start AND e.window_end = p.window_end
    AND e.store_id IS NOT DISTINCT FROM p.store_id
WHERE (e.present, e.revenue, e.units, e.sales)
    IS DISTINCT FROM (p.present, p.revenue, p.units, p.sales)

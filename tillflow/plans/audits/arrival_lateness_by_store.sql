WITH stores_delays AS (
    SELECT store_id, count(*) AS event_count,
           list_sort(list((epoch_us(arrived_at) - epoch_us(event_ts)) / 1e6)) AS delays
    FROM feed WHERE event_ts IS NOT NULL
    GROUP BY store_id
)
SELECT store_id, event_count,
       len(list_filter(delays, lambda delay: delay < 0)) AS early_count,
       len(list_filter(delays, lambda delay: delay > 300)) AS late_count,
       delays[(event_count * 50 + 99) // 100] AS p50_seconds,
       delays[(event_count * 95 + 99) // 100] AS p95_seconds,
       delays[(event_count * 99 + 99) // 100] AS p99_seconds,
       delays[-1] AS max_seconds
FROM stores_delays

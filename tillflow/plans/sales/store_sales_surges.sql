WITH hourly AS (
    SELECT store_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS sales
    FROM live GROUP BY ALL
)
SELECT h.store_id, h.hour_start, h.sales AS transaction_count,
       count(*)::INTEGER AS baseline_days, avg(b.sales) AS baseline_mean
FROM hourly h
JOIN hourly b
    ON b.store_id = h.store_id AND hour(b.hour_start) = hour(h.hour_start)
   AND h.hour_start::DATE - b.hour_start::DATE BETWEEN 1 AND 7
GROUP BY h.store_id, h.hour_start, h.sales
HAVING h.sales >= 5 AND h.sales * count(*) > 3 * sum(b.sales)

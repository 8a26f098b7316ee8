SELECT date_trunc('hour', arrived_at) AS window_start, store_id,
       count(*) AS event_count,
       count(*) FILTER (arrival_no NOT IN (SELECT arrival_no FROM accepted)) AS incomplete_count,
       max(epoch_us(arrived_at) - epoch_us(event_ts)) / 1e6 AS max_delay_seconds
FROM feed
WHERE window_start + INTERVAL 61 MINUTE <= (SELECT max(arrived_at) FROM feed)
GROUP BY window_start, store_id

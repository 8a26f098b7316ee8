SELECT store_id, arrived_at::DATE AS arrival_day,
       CASE WHEN event_ts > arrived_at THEN 'ahead' ELSE 'behind' END AS fault,
       count(*) AS event_count,
       min(epoch_us(event_ts) - epoch_us(arrived_at)) / 1e6 AS least_offset_seconds,
       max(epoch_us(event_ts) - epoch_us(arrived_at)) / 1e6 AS greatest_offset_seconds
FROM feed
WHERE event_ts NOT BETWEEN arrived_at - INTERVAL 720 HOUR AND arrived_at + INTERVAL 1 MINUTE
GROUP BY store_id, arrival_day, fault

WITH paused AS (
    SELECT store_id, event_ts, op,
           event_ts > lag(event_ts) OVER (PARTITION BY store_id ORDER BY event_ts)
               + INTERVAL 30 MINUTE AS after_pause
    FROM feed WHERE store_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY store_id ORDER BY event_ts) AS pauses
    FROM paused
)
SELECT store_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS event_count, count(*) FILTER (op = 'DELETE') AS void_count
FROM numbered
GROUP BY store_id, pauses

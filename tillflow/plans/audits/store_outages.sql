WITH silences AS (
    SELECT store_id,
           lag(arrived_at) OVER (PARTITION BY store_id ORDER BY arrived_at) AS last_heard_at,
           arrived_at AS heard_again_at
    FROM feed
    QUALIFY heard_again_at > last_heard_at + INTERVAL 30 MINUTE
)
SELECT store_id, last_heard_at, heard_again_at, count(*) AS backlog_events
FROM silences JOIN feed USING (store_id)
WHERE event_ts > last_heard_at AND event_ts < heard_again_at
  AND arrived_at > event_ts + INTERVAL 300 SECOND
GROUP BY store_id, last_heard_at, heard_again_at
HAVING backlog_events >= 3

WITH clocks AS (
    SELECT batch_no, max(max(arrived_at)) OVER (ORDER BY batch_no) AS clock
    FROM feed GROUP BY batch_no
),
expected AS (
    SELECT *, unnest((SELECT list(store_id) FROM stores)) AS store_id FROM clocks
)
SELECT e.batch_no, e.store_id,
       count(*) FILTER (f.batch_no = e.batch_no) AS batch_events,
       max(arrived_at) AS last_arrived_at,
       coalesce(last_arrived_at < clock - INTERVAL 24 HOUR, true) AS is_silent
FROM expected e LEFT JOIN feed f ON f.store_id = e.store_id AND f.batch_no <= e.batch_no
GROUP BY e.batch_no, e.store_id, clock

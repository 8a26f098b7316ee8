SELECT v.arrival_no, v.transaction_id, v.store_id, v.event_ts AS void_ts,
       min(s.arrival_no) AS sale_arrival_no,
       arg_min((epoch_us(v.event_ts) - epoch_us(s.event_ts)) / 1e6, s.arrival_no) AS delay_seconds
FROM accepted v
LEFT JOIN accepted s
    ON s.op = 'INSERT' AND s.transaction_id = v.transaction_id
   AND v.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 180 SECOND
WHERE v.op = 'DELETE'
GROUP BY ALL

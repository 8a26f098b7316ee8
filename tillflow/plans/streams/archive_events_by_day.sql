SELECT event_ts::DATE AS event_day, count(*) AS row_count, count(DISTINCT batch_no) AS batch_count,
       min(arrival_no) AS first_arrival_no, max(arrival_no) AS last_arrival_no
FROM feed
GROUP BY ALL

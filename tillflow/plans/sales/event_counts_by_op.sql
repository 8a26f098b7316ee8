SELECT op, count(*) AS event_count, (SELECT count(*) FROM feed) AS total_events
FROM feed
GROUP BY op

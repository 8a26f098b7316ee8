WITH changes AS (
    SELECT v.op,
           list_min(list_filter([0, 30, 60, 120, 180, 300, 3600, 86400, 604800],
                                lambda bound: e.event_ts + to_seconds(bound) >= v.event_ts))
               AS up_to_seconds
    FROM versions v JOIN earliest e USING (transaction_id)
    WHERE v.op_seq > e.op_seq AND v.op IN ('UPDATE', 'DELETE')
)
SELECT op, up_to_seconds, count(*) AS change_count,
       sum(count(*)) OVER (PARTITION BY op ORDER BY up_to_seconds NULLS LAST)
           / sum(count(*)) OVER (PARTITION BY op) AS cumulative_share
FROM changes
GROUP BY op, up_to_seconds

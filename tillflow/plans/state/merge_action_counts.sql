WITH candidates AS (
    SELECT transaction_id, op, op_seq, batch_no FROM batch_changes
    UNION ALL
    SELECT transaction_id, op, op_seq, NULL FROM opening
),
actions AS (
    SELECT c.batch_no,
           CASE WHEN held.op_seq >= c.op_seq THEN 'stale'
                WHEN c.op <> 'DELETE' AND held.op IS NULL THEN 'inserted'
                WHEN c.op <> 'DELETE' AND held.op = 'DELETE' THEN 'revived'
                WHEN c.op <> 'DELETE' THEN 'updated'
                WHEN held.op <> 'DELETE' THEN 'deleted'
                ELSE 'unmatched_voids' END AS effect
    FROM batch_changes c
    LEFT JOIN candidates held
        ON held.transaction_id = c.transaction_id AND coalesce(held.batch_no < c.batch_no, true)
    QUALIFY row_number() OVER (
        PARTITION BY c.batch_no, c.transaction_id
        ORDER BY held.op_seq DESC NULLS LAST, held.batch_no NULLS FIRST) = 1
)
SELECT batch_no,
       count(*) FILTER (effect = 'inserted') AS inserted,
       count(*) FILTER (effect = 'updated') AS updated,
       count(*) FILTER (effect = 'revived') AS revived,
       count(*) FILTER (effect = 'deleted') AS deleted,
       count(*) FILTER (effect = 'unmatched_voids') AS unmatched_voids,
       count(*) FILTER (effect = 'stale') AS stale
FROM batches LEFT JOIN actions USING (batch_no)
GROUP BY batch_no

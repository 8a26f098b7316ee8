WITH backlog AS (
    SELECT partition_no, max(offset_no) AS last_offset
    FROM topic_records
    WHERE topic = 'till-changes' AND broker_ts < TIMESTAMP '2026-03-09'
    GROUP BY partition_no
)
SELECT event_id, transaction_id, op, op_seq, event_ts,
       store_id, product_id, quantity, unit_price, payment_type
FROM decoded_accepted LEFT JOIN backlog USING (partition_no)
WHERE source = 'topic' AND coalesce(offset_no > last_offset, true)
QUALIFY op <> 'DELETE' AND row_number() OVER (
    PARTITION BY transaction_id ORDER BY op_seq DESC, partition_no, offset_no) = 1

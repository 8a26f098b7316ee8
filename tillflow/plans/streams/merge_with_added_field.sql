SELECT event_id, transaction_id, op, op_seq, event_ts,
       store_id, product_id, quantity, unit_price, payment_type,
       CASE WHEN broker_ts >= TIMESTAMP '2026-03-21' THEN lane_no END AS lane_no
FROM decoded_accepted
WHERE source = 'topic'
QUALIFY op <> 'DELETE' AND row_number() OVER (
    PARTITION BY transaction_id ORDER BY op_seq DESC, partition_no, offset_no) = 1

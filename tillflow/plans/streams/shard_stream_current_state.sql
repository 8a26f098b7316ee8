SELECT event_id, transaction_id, op, op_seq, event_ts,
       store_id, product_id, quantity, unit_price, payment_type
FROM decoded_accepted
WHERE source = 'shards'
QUALIFY op <> 'DELETE' AND row_number() OVER (
    PARTITION BY transaction_id ORDER BY op_seq DESC, arrived_at, shard_id, sequence_no) = 1

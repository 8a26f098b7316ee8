SELECT arrival_no, batch_no, event_id, transaction_id, op, op_seq, event_ts,
       store_id, product_id, quantity, unit_price, payment_type
FROM feed
QUALIFY event_id IS NULL
     OR row_number() OVER (PARTITION BY event_id ORDER BY batch_no, arrival_no) = 1

SELECT event_id, transaction_id, op, op_seq, event_ts,
       store_id, product_id, quantity, unit_price, payment_type
FROM feed

SELECT arrival_no, batch_no,
       concat_ws(',',
                 CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                 CASE WHEN op IS NULL THEN 'op' END,
                 CASE WHEN op_seq IS NULL THEN 'op_seq' END,
                 CASE WHEN event_ts IS NULL THEN 'event_ts' END) AS missing_fields,
       event_id, transaction_id, op, op_seq, event_ts,
       store_id, product_id, quantity, unit_price, payment_type
FROM feed
WHERE arrival_no NOT IN (SELECT arrival_no FROM accepted)

SELECT file_name, event_id, transaction_id, op, op_seq, event_ts,
       store_id, product_id, quantity, unit_price, payment_type
FROM decoded
WHERE source = 'files' AND ends_with(file_name, '.jsonl')

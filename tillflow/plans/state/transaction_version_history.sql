SELECT transaction_id, op_seq, event_id, op,
       store_id, product_id, quantity, unit_price, payment_type,
       event_ts AS valid_from,
       lead(event_ts) OVER history AS valid_to,
       lead(op_seq) OVER history IS NULL AND op <> 'DELETE' AS is_current
FROM versions
WINDOW history AS (PARTITION BY transaction_id ORDER BY op_seq)

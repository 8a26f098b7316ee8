WITH verdicts AS (
    SELECT batch_no, unnest([
        {field_name: 'event_id', is_valid: event_id <> ''},
        {field_name: 'transaction_id', is_valid: transaction_id <> ''},
        {field_name: 'op', is_valid: op IN ('INSERT', 'UPDATE', 'DELETE')},
        {field_name: 'op_seq', is_valid: op_seq >= 1},
        {field_name: 'event_ts',
         is_valid: event_ts BETWEEN arrived_at - INTERVAL 720 HOUR AND arrived_at},
        {field_name: 'store_id',
         is_valid: if(f.store_id IS NULL, NULL, s.store_id IS NOT NULL)},
        {field_name: 'product_id',
         is_valid: if(f.product_id IS NULL, NULL, p.product_id IS NOT NULL)},
        {field_name: 'quantity', is_valid: quantity >= 1},
        {field_name: 'unit_price', is_valid: isfinite(unit_price) AND unit_price > 0},
        {field_name: 'payment_type',
         is_valid: payment_type IN ('card', 'cash', 'mobile_wallet', 'voided')}
    ], recursive := true)
    FROM feed f
    LEFT JOIN stores s ON s.store_id = f.store_id
    LEFT JOIN products p ON p.product_id = f.product_id
)
SELECT batch_no, field_name, count(*) AS row_count,
       count(*) FILTER (is_valid IS NULL) AS null_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       (null_count + invalid_count) / count(*) AS bad_share
FROM verdicts
GROUP BY batch_no, field_name

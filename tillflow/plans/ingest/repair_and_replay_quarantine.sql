WITH patched AS (
    SELECT * REPLACE (
        coalesce(event_ts, arrived_at) AS event_ts,
        coalesce(op_seq, CASE WHEN op = 'INSERT' THEN 1 END) AS op_seq)
    FROM feed
),
winners AS (
    SELECT * FROM patched
    WHERE transaction_id IS NOT NULL AND op IS NOT NULL AND op_seq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, arrival_no) = 1
)
SELECT arrival_no, event_id, transaction_id, op, op_seq, event_ts,
       store_id, product_id, quantity, unit_price, payment_type, replaced_arrival_no
FROM winners
LEFT JOIN (SELECT transaction_id, arrival_no AS replaced_arrival_no FROM latest)
    USING (transaction_id)
WHERE arrival_no NOT IN (SELECT arrival_no FROM accepted)

WITH known AS (
    SELECT * FROM accepted
    WHERE arrived_at < TIMESTAMP '2026-03-16'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, arrival_no) = 1
)
SELECT event_id, transaction_id, op, op_seq, event_ts,
       store_id, product_id, quantity, unit_price, payment_type,
       CASE WHEN final_arrival_no = arrival_no THEN 'unchanged'
            WHEN final_op = 'DELETE' THEN 'voided'
            ELSE 'replaced' END AS outcome
FROM known
JOIN (SELECT transaction_id, arrival_no AS final_arrival_no, op AS final_op FROM latest)
    USING (transaction_id)
WHERE op <> 'DELETE'

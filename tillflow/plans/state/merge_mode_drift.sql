WITH merged AS (
    SELECT * FROM batch_changes
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no DESC) = 1
)
SELECT transaction_id,
       CASE WHEN t.op = 'DELETE' AND m.op <> 'DELETE' THEN 'revived'
            WHEN t.op <> 'DELETE' AND m.op = 'DELETE' THEN 'lost'
            WHEN t.op <> 'DELETE'
             AND (t.event_id, t.op, t.op_seq, t.event_ts, t.store_id,
                  t.product_id, t.quantity, t.unit_price, t.payment_type)
                 IS DISTINCT FROM
                 (m.event_id, m.op, m.op_seq, m.event_ts, m.store_id,
                  m.product_id, m.quantity, m.unit_price, m.payment_type) THEN 'stale'
       END AS drift,
       t.op_seq AS true_op_seq, t.arrival_no AS true_arrival_no,
       m.op_seq AS merged_op_seq, m.arrival_no AS merged_arrival_no
FROM latest t JOIN merged m USING (transaction_id)
WHERE drift IS NOT NULL

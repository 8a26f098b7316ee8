SELECT row_number() OVER (ORDER BY a.op_seq, a.arrival_no) AS history_no,
       transaction_id, a.op, a.op_seq, a.quantity, a.event_ts,
       live.quantity AS resolved_quantity
FROM accepted a LEFT JOIN live USING (transaction_id)
WHERE transaction_id = (
    SELECT arg_min(transaction_id, arrival_no) FROM accepted WHERE op = 'UPDATE')

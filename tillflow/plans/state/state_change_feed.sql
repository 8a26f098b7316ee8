WITH live_before_batch AS (
    SELECT b.batch_no, transaction_id, arrival_no
    FROM batches b JOIN live_after_batch l ON l.batch_no = b.previous_batch_no
),
changed AS (
    SELECT batch_no, o.arrival_no AS old_no, n.arrival_no AS new_no
    FROM live_before_batch o FULL JOIN live_after_batch n USING (batch_no, transaction_id)
    WHERE o.arrival_no IS DISTINCT FROM n.arrival_no
),
images AS (
    SELECT batch_no, old_no AS arrival_no,
           if(new_no IS NULL, 'delete', 'update_before') AS change_type
    FROM changed
    UNION ALL
    SELECT batch_no, new_no, if(old_no IS NULL, 'insert', 'update_after') FROM changed
)
SELECT images.batch_no, change_type, event_id, transaction_id, op, op_seq, event_ts,
       store_id, product_id, quantity, unit_price, payment_type
FROM images JOIN accepted USING (arrival_no)

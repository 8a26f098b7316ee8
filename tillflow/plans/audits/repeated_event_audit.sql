SELECT event_id, count(*) AS copies,
       count(DISTINCT (transaction_id, op, op_seq, event_ts, store_id,
                       product_id, quantity, unit_price, payment_type)) AS variants,
       count(DISTINCT batch_no) AS batch_count,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM feed
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1

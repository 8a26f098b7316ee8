SELECT store_id, date_trunc('hour', event_ts) AS hour_start,
       count(DISTINCT transaction_id) AS active_transactions,
       count(DISTINCT transaction_id) FILTER (op = 'DELETE') AS voided_transactions,
       voided_transactions / active_transactions AS void_rate
FROM accepted
WHERE store_id IS NOT NULL
GROUP BY store_id, hour_start
HAVING voided_transactions >= 3 AND 5 * voided_transactions >= active_transactions

WITH corrected AS (
    SELECT transaction_id, count(*) AS updates FROM accepted WHERE op = 'UPDATE' GROUP BY ALL
)
SELECT store_id,
       count(*) AS unique_transactions,
       count(*) FILTER (op <> 'DELETE') AS live_transactions,
       count(*) FILTER (op = 'DELETE') AS voided_transactions,
       coalesce(sum(updates), 0)::BIGINT AS corrections,
       count(updates) AS corrected_transactions,
       voided_transactions / unique_transactions AS void_rate
FROM latest LEFT JOIN corrected USING (transaction_id)
GROUP BY store_id

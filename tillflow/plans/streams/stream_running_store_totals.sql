SELECT batch_no, store_id,
       sum(quantity * unit_price) AS total_revenue,
       sum(quantity)::BIGINT AS total_units,
       count(*) AS transaction_count
FROM live_after_batch
GROUP BY batch_no, store_id

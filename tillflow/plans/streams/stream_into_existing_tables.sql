WITH sales AS (
    SELECT b.batch_no, store_id, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
           quantity, unit_price
    FROM batches b JOIN (SELECT * FROM opening UNION ALL BY NAME SELECT * FROM accepted) a
        ON a.batch_no IS NULL OR a.batch_no <= b.batch_no
    QUALIFY op <> 'DELETE' AND row_number() OVER (PARTITION BY b.batch_no, transaction_id
        ORDER BY op_seq DESC NULLS LAST, arrival_no NULLS FIRST) = 1
)
SELECT b.batch_no, count(s.batch_no) AS state_rows,
       coalesce(sum(quantity), 0)::BIGINT AS state_units,
       count(DISTINCT (store_id, window_start)) FILTER (window_start IS NOT NULL) AS metrics_rows,
       count(window_start) AS metrics_sales,
       coalesce(sum(quantity) FILTER (window_start IS NOT NULL), 0)::BIGINT AS metrics_units,
       coalesce(sum(quantity * unit_price) FILTER (window_start IS NOT NULL), 0) AS metrics_revenue
FROM batches b LEFT JOIN sales s ON b.batch_no = s.batch_no
GROUP BY b.batch_no

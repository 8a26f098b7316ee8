WITH resolved AS (
    SELECT * FROM decoded_accepted WHERE source = 'files'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY op_seq DESC, file_name, line_no) = 1
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, store_id,
       sum(quantity * unit_price) AS total_revenue,
       sum(quantity)::BIGINT AS total_units,
       count(*) AS transaction_count
FROM resolved
WHERE op <> 'DELETE'
GROUP BY window_start, store_id

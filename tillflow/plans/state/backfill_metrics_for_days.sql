WITH known AS (
    SELECT * FROM accepted
    WHERE arrived_at < TIMESTAMP '2026-03-16'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, arrival_no) = 1
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, store_id,
       sum(quantity * unit_price) AS total_revenue,
       sum(quantity)::BIGINT AS total_units,
       count(*) AS transaction_count
FROM known
WHERE op <> 'DELETE' AND window_start::DATE NOT BETWEEN DATE '2026-03-09' AND DATE '2026-03-13'
GROUP BY window_start, store_id
UNION ALL
SELECT * FROM metrics WHERE window_start::DATE BETWEEN DATE '2026-03-09' AND DATE '2026-03-13'

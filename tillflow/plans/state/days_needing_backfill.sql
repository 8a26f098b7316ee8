WITH published AS (
    SELECT * FROM accepted WHERE arrived_at < TIMESTAMP '2026-03-16'
    QUALIFY op <> 'DELETE' AND row_number() OVER (
        PARTITION BY transaction_id ORDER BY op_seq DESC, arrival_no) = 1
),
differences AS (
    SELECT 1 AS sign, * FROM live ANTI JOIN published USING (arrival_no)
    UNION ALL
    SELECT -1 AS sign, * FROM published ANTI JOIN live USING (arrival_no)
)
SELECT event_ts::DATE AS sale_day,
       count(DISTINCT (window_start, store_id)) AS touched_windows,
       count(*) FILTER (sign > 0) AS sales_added,
       count(*) FILTER (sign < 0) AS sales_removed,
       round(sum(sign * amount), 2) AS revenue_change
FROM differences
WHERE event_ts < TIMESTAMP '2026-03-16'
GROUP BY sale_day

WITH reported AS (
    SELECT * FROM decoded_accepted WHERE ends_with(file_name, '.jsonl')
),
resolved AS (
    SELECT * FROM reported
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY op_seq DESC, file_name, line_no) = 1
),
store_windows AS (
    SELECT round(sum(quantity * unit_price), 2) AS revenue, sum(quantity) AS units
    FROM resolved WHERE op <> 'DELETE'
    GROUP BY window_start, store_id
)
SELECT (SELECT count(*) FROM decoded WHERE ends_with(file_name, '.jsonl')) - count(*)
           AS rejected_lines,
       count(*) AS total_events,
       count(*) FILTER (op = 'UPDATE') AS corrections,
       (SELECT count(*) FROM resolved) AS unique_transactions,
       (SELECT count(*) FROM resolved WHERE op <> 'DELETE') AS live_transactions,
       (SELECT count(*) FROM resolved WHERE op = 'DELETE') AS voided_transactions,
       (SELECT count(*) FROM store_windows) AS window_rows,
       (SELECT round(coalesce(sum(revenue), 0), 2) FROM store_windows) AS total_revenue,
       (SELECT coalesce(sum(units), 0)::BIGINT FROM store_windows) AS total_units
FROM reported

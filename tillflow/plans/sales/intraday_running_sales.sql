WITH calendar AS (
    SELECT store_id,
           unnest(generate_series(min(m.window_start), max(m.window_start), INTERVAL 5 MINUTE))
               AS window_start
    FROM metrics m
    GROUP BY store_id, m.window_start::DATE
),
series AS (
    SELECT c.*, coalesce(transaction_count, 0) AS sales, coalesce(total_revenue, 0) AS amounts
    FROM calendar c
    LEFT JOIN metrics m
        ON m.window_start = c.window_start AND m.store_id IS NOT DISTINCT FROM c.store_id
)
SELECT store_id, window_start, sales AS transaction_count, round(amounts, 2) AS revenue,
       (sum(sales) OVER so_far)::BIGINT AS running_count,
       round(sum(amounts) OVER so_far, 2) AS running_revenue
FROM series
WINDOW so_far AS (PARTITION BY store_id, window_start::DATE ORDER BY window_start)

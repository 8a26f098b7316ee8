WITH hourly AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, category,
           round(sum(amount), 2) AS revenue, count(*) AS transaction_count
    FROM live JOIN products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY revenue DESC, category))::INTEGER
           AS rank_no,
       category, revenue, transaction_count
FROM hourly
QUALIFY rank_no <= 3

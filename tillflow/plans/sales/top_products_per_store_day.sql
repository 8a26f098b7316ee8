WITH daily AS (
    SELECT store_id, event_ts::DATE AS sale_day, product_id,
           round(sum(amount), 2) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM live WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, sale_day,
       (row_number() OVER (
           PARTITION BY store_id, sale_day ORDER BY revenue DESC, product_id))::INTEGER AS rank_no,
       product_id, revenue, units
FROM daily
QUALIFY rank_no <= 3

WITH daily AS (
    SELECT store_id, event_ts::DATE AS sale_day, count(*) AS sales, sum(amount) AS amounts
    FROM live GROUP BY ALL
)
SELECT d.store_id, d.sale_day, d.sales AS transaction_count,
       round(d.amounts, 2) AS revenue,
       round(sum(p.amounts) FILTER (p.sale_day = d.sale_day - 7), 2) AS prior_revenue,
       round(sum(p.amounts) FILTER (p.sale_day > d.sale_day - 7), 2) AS trailing_revenue,
       CASE WHEN prior_revenue > 0 THEN revenue / prior_revenue END AS revenue_ratio
FROM daily d
JOIN daily p
    ON p.store_id IS NOT DISTINCT FROM d.store_id
   AND p.sale_day BETWEEN d.sale_day - 7 AND d.sale_day
GROUP BY d.store_id, d.sale_day, d.sales, d.amounts

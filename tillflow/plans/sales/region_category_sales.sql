SELECT CASE grouping(sales_region, category)
           WHEN 0 THEN 'region_category' WHEN 1 THEN 'region' WHEN 2 THEN 'category' ELSE 'total'
       END AS grain,
       sales_region, category,
       sum(quantity * unit_price) AS total_revenue,
       sum(quantity)::BIGINT AS total_units,
       count(*) AS transaction_count
FROM live LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
GROUP BY CUBE (sales_region, category)
HAVING count(*) > 0

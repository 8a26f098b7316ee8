WITH priced AS (
    SELECT * FROM live WHERE isfinite(unit_price) AND unit_price > 0
),
usual AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5
)
SELECT transaction_id, store_id, product_id, unit_price, median_price,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN usual USING (product_id)
WHERE unit_price > 5 * median_price OR median_price > 5 * unit_price

WITH points AS (
    SELECT category, ln(unit_price / list_price) AS x, ln(quantity) AS y
    FROM live JOIN products USING (product_id)
    WHERE quantity >= 1 AND isfinite(list_price) AND list_price > 0
      AND unit_price BETWEEN list_price / 2 AND list_price * 2
)
SELECT category, count(*) AS sale_count,
       CASE WHEN max(x) - min(x) >= 0.01 THEN round(regr_slope(y, x), 9) END AS elasticity,
       CASE WHEN max(x) - min(x) >= 0.01 THEN round(regr_intercept(y, x), 9) END AS intercept
FROM points
GROUP BY category

SELECT * REPLACE (round(total_revenue, 2) AS total_revenue)
FROM metrics

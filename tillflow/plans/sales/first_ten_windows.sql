SELECT (row_number() OVER (ORDER BY window_start, store_id NULLS LAST))::INTEGER AS row_no,
       strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS window_text,
       store_id,
       revenue AS total_revenue,
       format('${:,.2f}', revenue) AS revenue_text,
       total_units, transaction_count
FROM (SELECT *, round(total_revenue, 2) + 0.0 AS revenue FROM metrics)
QUALIFY row_no <= 10

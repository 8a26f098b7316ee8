WITH hourly AS (
    SELECT store_id, date_trunc('hour', event_ts) AS hour_start, sum(amount) AS revenue
    FROM live
    WHERE store_id IS NOT NULL AND isfinite(amount) AND amount > 0
    GROUP BY ALL
)
SELECT *,
       list_reduce(list(revenue) OVER (PARTITION BY store_id ORDER BY hour_start),
                   lambda trend, this_hour: 0.8 * trend + 0.2 * least(this_hour, 3 * trend))
           AS smoothed_revenue
FROM hourly

WITH published AS (
    SELECT batch_no, window_start, store_id,
           count(*) AS sales,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           round(sum(amount), 2) AS revenue
    FROM live_after_batch
    GROUP BY ALL
)
SELECT b.batch_no, o.window_start, o.store_id,
       o.sales AS old_count, coalesce(n.sales, 0) AS new_count,
       o.units AS old_units, coalesce(n.units, 0) AS new_units,
       o.revenue AS old_revenue, coalesce(n.revenue, 0) AS new_revenue
FROM batches b
JOIN published o ON o.batch_no = b.previous_batch_no
LEFT JOIN published n
    ON n.batch_no = b.batch_no AND n.window_start = o.window_start
   AND n.store_id IS NOT DISTINCT FROM o.store_id
WHERE old_count <> new_count OR old_units <> new_units OR old_revenue <> new_revenue

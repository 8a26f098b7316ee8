WITH closing AS (
    SELECT *, window_start + INTERVAL 15 MINUTE AS closes_at FROM accepted
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, store_id,
       sum(quantity * unit_price) AS total_revenue,
       sum(quantity)::BIGINT AS total_units,
       count(*) AS transaction_count
FROM closing e
WHERE op <> 'DELETE' AND arrived_at < closes_at AND closes_at <= (SELECT max(arrived_at) FROM feed)
  AND NOT EXISTS (
      SELECT 1 FROM accepted r
      WHERE r.transaction_id = e.transaction_id AND r.arrived_at < e.closes_at
        AND (r.op_seq > e.op_seq OR (r.op_seq = e.op_seq AND r.arrival_no < e.arrival_no)))
GROUP BY window_start, store_id

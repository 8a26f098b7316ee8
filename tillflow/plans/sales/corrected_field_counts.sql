SELECT concat_ws(',',
                 if(n.store_id IS DISTINCT FROM o.store_id, 'store_id', NULL),
                 if(n.product_id IS DISTINCT FROM o.product_id, 'product_id', NULL),
                 if(n.quantity IS DISTINCT FROM o.quantity, 'quantity', NULL),
                 if(n.unit_price IS DISTINCT FROM o.unit_price, 'unit_price', NULL),
                 if(n.payment_type IS DISTINCT FROM o.payment_type, 'payment_type', NULL))
           AS changed_fields,
       count(*) AS correction_count,
       sum(coalesce(n.quantity, 0)::BIGINT - coalesce(o.quantity, 0))::BIGINT AS units_change,
       round(sum(coalesce(n.quantity, 0) * coalesce(n.unit_price, 0)
                 - coalesce(o.quantity, 0) * coalesce(o.unit_price, 0)), 2) AS revenue_change
FROM versions n
ASOF JOIN versions o ON n.transaction_id = o.transaction_id AND n.op_seq::BIGINT > o.op_seq::BIGINT
WHERE n.op = 'UPDATE'
GROUP BY ALL

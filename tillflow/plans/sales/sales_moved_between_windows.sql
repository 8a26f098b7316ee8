SELECT transaction_id,
       e.window_start AS from_window_start, e.store_id AS from_store_id,
       l.window_start AS to_window_start, l.store_id AS to_store_id,
       date_diff('minute', e.window_start, l.window_start) // 5 AS windows_moved,
       l.quantity * l.unit_price AS revenue
FROM earliest e JOIN live l USING (transaction_id)
WHERE e.window_start <> l.window_start OR e.store_id IS DISTINCT FROM l.store_id

WITH RECURSIVE links AS (
    SELECT child.transaction_id, v.transaction_id AS parent_id
    FROM latest v
    JOIN earliest parent ON parent.transaction_id = v.transaction_id
    JOIN earliest child
        ON child.store_id = v.store_id AND child.product_id = v.product_id
       AND child.quantity = v.quantity
    WHERE v.op = 'DELETE' AND child.event_ts > parent.event_ts
      AND child.event_ts > v.event_ts AND child.event_ts <= v.event_ts + INTERVAL 120 SECOND
    QUALIFY row_number() OVER (
        PARTITION BY child.transaction_id ORDER BY v.event_ts DESC, v.transaction_id) = 1
),
chains AS (
    SELECT transaction_id, parent_id, parent_id AS root_id, 1 AS depth
    FROM links WHERE parent_id NOT IN (SELECT transaction_id FROM links)
    UNION ALL
    SELECT links.transaction_id, links.parent_id, root_id, depth + 1
    FROM links JOIN chains ON chains.transaction_id = links.parent_id
)
SELECT * FROM chains

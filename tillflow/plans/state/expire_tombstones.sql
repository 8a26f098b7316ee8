SELECT transaction_id, op_seq, arrived_at, op = 'DELETE' AS is_tombstone
FROM latest
WHERE op <> 'DELETE' OR arrived_at >= (SELECT max(arrived_at) FROM feed) - INTERVAL 168 HOUR

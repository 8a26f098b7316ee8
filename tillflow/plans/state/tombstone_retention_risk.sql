WITH voids AS (
    SELECT transaction_id, arrived_at AS voided_at FROM latest WHERE op = 'DELETE'
)
SELECT retention_hours,
       (SELECT count(*) FROM voids) AS voided_transactions,
       (SELECT count(*) FROM voids
        WHERE voided_at + to_hours(retention_hours) >= (SELECT max(arrived_at) FROM feed))
           AS kept_tombstones,
       (SELECT count(DISTINCT transaction_id) FROM voids JOIN accepted USING (transaction_id)
        WHERE op <> 'DELETE' AND arrived_at > voided_at + to_hours(retention_hours))
           AS voids_at_risk
FROM (SELECT unnest([1, 6, 24, 72, 168, 336]) AS retention_hours)

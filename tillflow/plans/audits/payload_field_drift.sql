WITH records AS (
    SELECT DISTINCT partition_no, offset_no, broker_ts, body
    FROM payload_objects WHERE source = 'topic'
),
fields AS (
    SELECT broker_ts, field.key AS field_name,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN field.type = 'VARCHAR' THEN 'string'
                ELSE lower(field.type) END AS json_type
    FROM records, json_each(body) field
    QUALIFY row_number() OVER (
        PARTITION BY partition_no, offset_no, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS record_count,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       field_name IN ('event_id', 'transaction_id', 'op', 'op_seq', 'event_ts', 'store_id',
                      'product_id', 'quantity', 'unit_price', 'payment_type') AS is_declared
FROM fields
GROUP BY field_name, json_type

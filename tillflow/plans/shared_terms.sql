-- The terms that the queries' SQL definitions are written in. All times are UTC without a zone.
WITH feed AS (
    SELECT * REPLACE (
        timezone('UTC', arrived_at) AS arrived_at, timezone('UTC', event_ts) AS event_ts)
    FROM till_events
),
opening AS (
    SELECT * REPLACE (timezone('UTC', event_ts) AS event_ts) FROM opening_state
),
topic_records AS (
    SELECT * REPLACE (timezone('UTC', broker_ts) AS broker_ts) FROM till_topic_records
),
accepted AS (
    SELECT *,
           coalesce(quantity * unit_price, 0) AS amount,
           time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start
    FROM feed
    WHERE transaction_id IS NOT NULL AND op IS NOT NULL
      AND op_seq IS NOT NULL AND event_ts IS NOT NULL
),
versions AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY transaction_id, op_seq ORDER BY arrival_no) = 1
),
earliest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq, arrival_no) = 1
),
latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY op_seq DESC, arrival_no) = 1
),
live AS (
    SELECT * FROM latest WHERE op <> 'DELETE'
),
metrics AS (
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, store_id,
           sum(quantity * unit_price) AS total_revenue,
           sum(quantity)::BIGINT AS total_units,
           count(*) AS transaction_count
    FROM live
    GROUP BY window_start, store_id
),
batches AS (
    SELECT batch_no, lag(batch_no) OVER (ORDER BY batch_no) AS previous_batch_no
    FROM feed GROUP BY batch_no
),
batch_changes AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, transaction_id ORDER BY op_seq DESC, arrival_no) = 1
),
live_after_batch AS (
    SELECT b.batch_no, a.* EXCLUDE (batch_no)
    FROM batches b JOIN accepted a ON a.batch_no <= b.batch_no
    QUALIFY op <> 'DELETE' AND row_number() OVER (
        PARTITION BY b.batch_no, transaction_id ORDER BY op_seq DESC, arrival_no) = 1
),
merged_into_opening AS (
    SELECT * FROM (SELECT * FROM opening UNION ALL BY NAME SELECT * FROM accepted)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY op_seq DESC NULLS LAST, arrival_no NULLS FIRST) = 1
),
payloads AS (
    SELECT 'files' AS source, file_name, line_no, line_text AS payload_text
    FROM till_file_lines WHERE regexp_matches(line_text, '\S')
    UNION ALL BY NAME
    SELECT 'topic' AS source, partition_no, offset_no, broker_ts,
           try(decode(msg_value)) AS payload_text
    FROM topic_records WHERE topic = 'till-changes'
    UNION ALL BY NAME
    SELECT 'shards' AS source, arrived_at, shard_id, sequence_no,
           try(decode(payload)) AS payload_text
    FROM till_shard_records
),
payload_objects AS (
    SELECT *,
           CASE WHEN json_valid(payload_text) AND regexp_matches(payload_text, '^\s*\{')
                THEN payload_text ELSE '{}' END::JSON AS body
    FROM payloads
),
decoded AS (
    SELECT * EXCLUDE (payload_text, body),
           body ->> 'event_id' AS event_id,
           body ->> 'transaction_id' AS transaction_id,
           body ->> 'op' AS op,
           CASE WHEN json_type(body, 'op_seq') LIKE '%BIGINT'
                THEN try_cast(body ->> 'op_seq' AS INTEGER) END AS op_seq,
           CASE WHEN regexp_matches(body ->> 'event_ts', '^\d{4}-\d\d-\d\d.+(Z|[+-][\d:]+)$')
                THEN timezone('UTC', try_cast(body ->> 'event_ts' AS TIMESTAMPTZ))
                WHEN regexp_matches(body ->> 'event_ts', '^\d{4}-\d\d-\d\d')
                THEN try_cast(body ->> 'event_ts' AS TIMESTAMP) END AS event_ts,
           body ->> 'store_id' AS store_id,
           body ->> 'product_id' AS product_id,
           CASE WHEN json_type(body, 'quantity') LIKE '%BIGINT'
                THEN try_cast(body ->> 'quantity' AS INTEGER) END AS quantity,
           CASE WHEN json_type(body, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR (body ->> 'unit_price') IN ('NaN', 'Infinity', '-Infinity')
                THEN try_cast(body ->> 'unit_price' AS DOUBLE) END AS unit_price,
           body ->> 'payment_type' AS payment_type,
           CASE WHEN json_type(body, 'lane_no') LIKE '%BIGINT'
                THEN try_cast(body ->> 'lane_no' AS INTEGER) END AS lane_no
    FROM payload_objects
),
decoded_accepted AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start
    FROM decoded
    WHERE transaction_id IS NOT NULL AND op IS NOT NULL
      AND op_seq IS NOT NULL AND event_ts IS NOT NULL
)

WITH copies AS (
    SELECT source, event_id, store_id,
           (transaction_id, op, op_seq, event_ts, store_id,
            product_id, quantity, unit_price, payment_type) AS fields
    FROM decoded
    WHERE event_id IS NOT NULL AND (source = 'topic' OR ends_with(file_name, '.jsonl'))
    QUALIFY row_number() OVER (
        PARTITION BY source, event_id ORDER BY file_name, line_no, partition_no, offset_no) = 1
)
SELECT if(f.event_id IS NULL, t.store_id, f.store_id) AS store_id,
       count(*) FILTER (t.event_id IS NULL) AS only_files,
       count(*) FILTER (f.event_id IS NULL) AS only_topic,
       count(*) FILTER (f.fields IS NOT DISTINCT FROM t.fields) AS matching,
       count(*) FILTER (f.event_id = t.event_id AND f.fields IS DISTINCT FROM t.fields) AS differing
FROM (SELECT * FROM copies WHERE source = 'files') f
FULL JOIN (SELECT * FROM copies WHERE source = 'topic') t ON f.event_id = t.event_id
GROUP BY 1

WITH records AS (
    SELECT DISTINCT partition_no, offset_no, msg_key, transaction_id
    FROM topic_records JOIN decoded USING (partition_no, offset_no)
    WHERE topic = 'till-changes'
),
split AS (
    SELECT transaction_id FROM records
    GROUP BY transaction_id HAVING count(DISTINCT partition_no) > 1
)
SELECT partition_no,
       count(*) AS record_count,
       count(*) FILTER (msg_key IS NULL) AS missing_keys,
       count(*) FILTER (msg_key <> encode(records.transaction_id)) AS wrong_keys,
       count(DISTINCT split.transaction_id) AS split_transactions,
       count(*) / (SELECT count(*) FROM records) AS load_share
FROM records LEFT JOIN split ON split.transaction_id = records.transaction_id
GROUP BY partition_no

SELECT topic, partition_no, offset_no, broker_ts, msg_key, msg_value
FROM topic_records
WHERE msg_key IS NOT NULL
QUALIFY msg_value IS NOT NULL
    AND row_number() OVER (PARTITION BY topic, partition_no, msg_key ORDER BY offset_no DESC) = 1

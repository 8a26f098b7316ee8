WITH offsets AS (
    SELECT topic, partition_no, offset_no, count(*) AS copies,
           coalesce(offset_no - 1 - lag(offset_no) OVER (
               PARTITION BY topic, partition_no ORDER BY offset_no), 0) AS gap
    FROM topic_records
    GROUP BY topic, partition_no, offset_no
)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) AS record_count, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_offsets,
       max(gap) AS longest_gap
FROM offsets
GROUP BY topic, partition_no

WITH conflicts AS (
    SELECT transaction_id FROM accepted
    GROUP BY transaction_id, op_seq HAVING count(DISTINCT event_id) > 1
),
overtaken AS (
    SELECT transaction_id FROM versions
    QUALIFY arrival_no < max(arrival_no) OVER (PARTITION BY transaction_id ORDER BY op_seq)
),
histories AS (
    SELECT transaction_id, count(*) AS event_count,
           NOT bool_or(op = 'INSERT') AS missing_insert,
           list_sort(list(DISTINCT op_seq)) <> generate_series(1, count(DISTINCT op_seq))
               AS bad_sequence,
           transaction_id IN (SELECT * FROM conflicts) AS seq_conflict,
           coalesce(max(op_seq) > min(op_seq) FILTER (op = 'DELETE'), false) AS changed_after_void,
           transaction_id IN (SELECT * FROM overtaken) AS out_of_order
    FROM accepted
    GROUP BY transaction_id
)
SELECT * FROM histories
WHERE missing_insert OR bad_sequence OR seq_conflict OR changed_after_void OR out_of_order

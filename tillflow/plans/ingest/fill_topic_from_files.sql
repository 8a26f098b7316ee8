SELECT event_id, file_name, line_no, 'till-changes' AS topic,
       encode(transaction_id) AS msg_key, encode(line_text) AS msg_value
FROM decoded
JOIN till_file_lines USING (file_name, line_no)
ANTI JOIN (SELECT event_id FROM decoded WHERE source = 'topic') USING (event_id)
WHERE event_id IS NOT NULL AND ends_with(file_name, '.jsonl')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_name, line_no) = 1

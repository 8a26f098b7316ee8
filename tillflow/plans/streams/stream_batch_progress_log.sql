SELECT b.batch_no,
       (SELECT count(*) FROM feed WHERE batch_no = b.batch_no) AS raw_events,
       (SELECT count(*) FROM feed WHERE batch_no = b.batch_no)
           - (SELECT count(*) FROM accepted WHERE batch_no = b.batch_no) AS skipped_rows,
       (SELECT count(*) FROM batch_changes WHERE batch_no = b.batch_no AND op <> 'DELETE')
           AS upserted,
       (SELECT count(*) FROM batch_changes WHERE batch_no = b.batch_no AND op = 'DELETE') AS voided,
       (SELECT count(DISTINCT (store_id, window_start)) FROM live_after_batch
        WHERE batch_no = b.batch_no) AS metrics_rows
FROM batches b

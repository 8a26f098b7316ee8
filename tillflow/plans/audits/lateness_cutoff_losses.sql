WITH cutoffs AS (
    SELECT unnest([1, 10, 60, 1440, 10080]) AS allowed_minutes
),
on_time AS (
    SELECT * FROM accepted JOIN cutoffs ON arrived_at <= event_ts + to_minutes(allowed_minutes)
    QUALIFY op <> 'DELETE' AND row_number() OVER (
        PARTITION BY allowed_minutes, transaction_id ORDER BY op_seq DESC, arrival_no) = 1
),
compared AS (
    SELECT allowed_minutes, w.arrival_no AS whole_no, k.arrival_no AS kept_no,
           abs(coalesce(w.amount, 0) - coalesce(k.amount, 0)) AS difference
    FROM (SELECT *, unnest((SELECT list(allowed_minutes) FROM cutoffs)) AS allowed_minutes
          FROM live) w
    FULL JOIN on_time k USING (allowed_minutes, transaction_id)
)
SELECT c.allowed_minutes,
       (SELECT count(*) FROM accepted WHERE arrived_at > event_ts + to_minutes(c.allowed_minutes))
           AS dropped_events,
       count(whole_no) FILTER (kept_no IS NULL) AS missing_sales,
       count(kept_no) FILTER (whole_no IS NULL) AS phantom_sales,
       count(*) FILTER (whole_no <> kept_no) AS altered_sales,
       coalesce(sum(difference), 0) AS revenue_error
FROM cutoffs c LEFT JOIN compared USING (allowed_minutes)
GROUP BY c.allowed_minutes

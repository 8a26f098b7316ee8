SELECT e.event_ts::DATE AS sale_day, e.store_id,
       count(*) AS transaction_count,
       round(sum(e.amount), 2) AS gross_revenue,
       round(sum(if(l.op = 'DELETE', 0, l.amount - e.amount)), 2) AS correction_change,
       round(sum(if(l.op = 'DELETE', e.amount, 0)), 2) AS voided_revenue,
       round(sum(if(l.op = 'DELETE', 0, l.amount)), 2) AS net_revenue
FROM earliest e JOIN latest l USING (transaction_id)
GROUP BY ALL

WITH zoned AS (
    SELECT latest.*, coalesce(zones.name, 'UTC') AS zone_name, op <> 'DELETE' AS is_live
    FROM latest
    LEFT JOIN stores USING (store_id)
    LEFT JOIN pg_timezone_names() zones ON zones.name = stores.time_zone
)
SELECT store_id, timezone(zone_name, timezone('UTC', event_ts))::DATE AS local_day,
       count(*) FILTER (is_live) AS sale_count,
       count(*) FILTER (NOT is_live) AS void_count,
       round(sum(if(is_live, amount, 0)), 2) AS revenue,
       round(sum(if(is_live AND payment_type = 'cash', amount, 0)), 2) AS cash_revenue,
       min(event_ts) FILTER (is_live) AS first_sale_at,
       max(event_ts) FILTER (is_live) AS last_sale_at
FROM zoned
GROUP BY ALL

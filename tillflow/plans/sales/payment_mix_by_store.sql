WITH cleaned AS (
    SELECT *, translate(trim(payment_type, ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS way
    FROM live
)
SELECT store_id,
       CASE WHEN coalesce(way, '') = '' THEN 'unknown'
            WHEN way IN ('card', 'cash', 'mobile_wallet') THEN way
            ELSE 'other' END AS payment_group,
       count(*) AS transaction_count,
       round(sum(amount), 2) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS sale_share
FROM cleaned
GROUP BY store_id, payment_group

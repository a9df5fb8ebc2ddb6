SELECT ts // 3600 * 3600 AS hour_start, cells['province_id'] AS province_id, name AS province_name,
    count(*) AS n_orders, count(DISTINCT cells['user_id']) AS buyers,
    CAST(coalesce(sum(amounts['total_cents']), 0) AS BIGINT) AS total_cents
FROM first_inserts
LEFT JOIN dim_base_province ON id = cells['province_id']
WHERE source_table = 'order_info' AND ts IS NOT NULL
GROUP BY ALL

WITH touches AS (
    SELECT day, item, 'display' AS kind FROM display_rows
    UNION ALL BY NAME
    SELECT day, act ->> '$.item' AS item, act ->> '$.action_id' AS kind
    FROM (SELECT day, unnest(actions) AS act FROM valid_records WHERE NOT is_start)
    WHERE kind IN ('click', 'cart_add')
    UNION ALL BY NAME
    SELECT day, page_item AS item, 'view' AS kind
    FROM valid_records
    WHERE NOT is_start AND page_id = 'goods_detail'
    UNION ALL BY NAME
    SELECT strftime(epoch_ms(ts * 1000), '%Y%m%d') AS day, cells['sku_id'] AS item,
        source_table AS kind, amounts
    FROM first_inserts
    WHERE source_table IN ('order_detail', 'order_refund_info')
)
SELECT day, item,
    count(*) FILTER (kind = 'display') AS n_displays,
    count(*) FILTER (kind = 'click') AS n_clicks,
    count(*) FILTER (kind = 'cart_add') AS n_cart_adds,
    count(*) FILTER (kind = 'view') AS n_views,
    CAST(coalesce(sum(amounts['sku_num']) FILTER (kind = 'order_detail'), 0) AS BIGINT) AS units,
    TRY_CAST(coalesce(sum(CAST(amounts['sku_num'] AS HUGEINT) * amounts['price_cents'])
        FILTER (kind = 'order_detail'), 0) AS BIGINT) AS order_cents,
    CAST(coalesce(sum(amounts['refund_cents'])
        FILTER (kind = 'order_refund_info'), 0) AS BIGINT) AS refund_cents
FROM touches
WHERE day IS NOT NULL AND item IS NOT NULL
GROUP BY day, item

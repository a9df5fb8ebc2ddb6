SELECT line.row_id AS detail_id, line.cells['sku_id'] AS sku_id, line.ts,
    CASE WHEN c.operate_type = 'delete' THEN 'deleted' WHEN c.seq IS NOT NULL THEN 'change'
         WHEN s.id IS NOT NULL THEN 'stored' ELSE 'unknown' END AS origin,
    CASE origin WHEN 'change' THEN c.amounts['price_cents']
                WHEN 'stored' THEN TRY_CAST(regexp_extract(s.price_cents, '^\d{1,13}$') AS BIGINT)
    END AS list_cents,
    CASE origin WHEN 'change' THEN c.cells['category_id']
                WHEN 'stored' THEN s.category_id END AS category_id,
    list_cents - line.amounts['price_cents'] AS discount_cents
FROM first_inserts line
LEFT JOIN dim_sku_info s ON s.id = line.cells['sku_id']
LEFT JOIN row_changes c
    ON c.source_table = 'sku_info' AND c.row_id = line.cells['sku_id'] AND c.ts <= line.ts
WHERE line.source_table = 'order_detail' AND line.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line.row_id ORDER BY c.ts DESC, c.seq DESC) = 1

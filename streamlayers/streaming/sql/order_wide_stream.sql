SELECT line.row_id AS detail_id, o.row_id AS order_id, line.cells['sku_id'] AS sku_id,
    TRY(line.amounts['sku_num'] * line.amounts['price_cents']) AS amount_cents,
    o.ts AS order_ts, o.cells['user_id'] AS user_id, o.cells['province_id'] AS province_id,
    u.gender, p.name AS province_name, s.category_id
FROM first_inserts line
JOIN first_inserts o ON o.source_table = 'order_info' AND o.row_id = line.cells['order_id']
LEFT JOIN dim_user_info u ON u.id = o.cells['user_id']
LEFT JOIN dim_base_province p ON p.id = o.cells['province_id']
LEFT JOIN dim_sku_info s ON s.id = line.cells['sku_id']
WHERE line.source_table = 'order_detail'
    AND abs(epoch_us(line.arrived_at) - epoch_us(o.arrived_at)) <= 3600000000

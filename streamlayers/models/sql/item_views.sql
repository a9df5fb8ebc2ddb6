-- The views that the recommendations learn from, and the recent ones that they hold out.
SELECT mid, page_item AS item,
    arrival_ms // 86400000 >= (SELECT max(arrival_ms) // 86400000 - 2 FROM app_rows) AS is_recent
FROM valid_records
WHERE NOT is_start AND page_id = 'goods_detail' AND page_item IS NOT NULL

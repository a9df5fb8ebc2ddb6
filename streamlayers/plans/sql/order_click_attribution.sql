WITH lines AS (
    SELECT line.row_id AS detail_id, o.cells['user_id'] AS user_id, line.cells['sku_id'] AS sku_id,
        line.ts * 1000 AS bought_ms
    FROM first_inserts line
    LEFT JOIN first_inserts o ON o.source_table = 'order_info' AND o.row_id = line.cells['order_id']
    WHERE line.source_table = 'order_detail' AND line.ts IS NOT NULL
), clicks AS (
    SELECT *, unnest(clicked_items) AS item FROM valid_records WHERE NOT is_start
)
SELECT detail_id, user_id, sku_id, seq AS click_seq, page_id,
    [part ->> '$.display_type' FOR part IN shown IF (part ->> '$.item') = sku_id][1] AS display_type
FROM lines
LEFT JOIN clicks
    ON uid = user_id AND item = sku_id AND ts BETWEEN bought_ms - 86400000 AND bought_ms
QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY ts DESC, seq DESC) = 1

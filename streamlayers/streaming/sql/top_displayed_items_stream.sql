WITH counts AS (
    SELECT day, page_id, item, count(*) AS n_displays
    FROM display_rows
    WHERE item IS NOT NULL AND ts IS NOT NULL AND page_id IS NOT NULL
    GROUP BY ALL
)
SELECT day, page_id,
    CAST(row_number() OVER (PARTITION BY day, page_id ORDER BY n_displays DESC, item) AS INT) place,
    item, n_displays, sku_name
FROM counts
LEFT JOIN dim_sku_info ON id = item
QUALIFY place <= 10

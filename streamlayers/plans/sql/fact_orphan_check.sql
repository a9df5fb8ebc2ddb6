WITH foreign_keys (source_table, column_name, parent_table) AS (
    VALUES ('order_detail', 'order_id', 'order_info'), ('payment_info', 'order_id', 'order_info'),
        ('order_detail', 'sku_id', 'sku_info'), ('order_info', 'user_id', 'user_info'),
        ('order_info', 'province_id', 'base_province')
), pointers AS (
    SELECT *, cells[column_name] AS parent_id
    FROM first_inserts
    JOIN foreign_keys USING (source_table)
), parents AS (
    SELECT source_table AS parent_table, row_id AS parent_id, min(seq) AS parent_seq
    FROM row_changes
    GROUP BY ALL
)
SELECT source_table, row_id, column_name, parent_id,
    CASE WHEN parent_id IS NULL THEN 'null_key' WHEN parent_seq > seq THEN 'late'
         ELSE 'missing' END AS status,
    parent_seq
FROM pointers
LEFT JOIN parents USING (parent_table, parent_id)
WHERE (parent_seq IS NULL OR parent_seq > seq) AND NOT EXISTS (
    SELECT 1 FROM stored_cells WHERE sink_table = 'dim_' || parent_table AND row_key = parent_id
)

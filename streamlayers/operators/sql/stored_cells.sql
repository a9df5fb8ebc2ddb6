-- The non-null cells of the stored dimensions.
WITH stored AS (
    SELECT 'dim_user_info' AS sink_table, id AS row_key, * FROM dim_user_info
    UNION ALL BY NAME
    SELECT 'dim_sku_info' AS sink_table, id AS row_key, * FROM dim_sku_info
    UNION ALL BY NAME
    SELECT 'dim_base_province' AS sink_table, id AS row_key, * FROM dim_base_province
    UNION ALL BY NAME
    SELECT 'dim_base_category' AS sink_table, id AS row_key, * FROM dim_base_category
)
SELECT * FROM stored UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (sink_table, row_key))))

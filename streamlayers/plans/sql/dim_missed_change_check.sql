WITH distinct_changes AS (
    SELECT *
    FROM row_changes
    WHERE source_table IN ('user_info', 'sku_info')
    QUALIFY seq = min(seq) OVER (PARTITION BY value)
), chained AS (
    SELECT *, lag(cells) OVER (PARTITION BY source_table, row_id ORDER BY ts NULLS FIRST, seq) known
    FROM distinct_changes
), checks AS (
    SELECT *, 'dim_' || source_table AS sink_table, row_id AS row_key,
        unnest(map_keys(old_cells)) AS column_name
    FROM chained
    WHERE operate_type = 'update'
)
SELECT seq, source_table, row_id, column_name,
    CASE WHEN known IS NULL THEN cell ELSE known[column_name] END AS expected,
    old_cells[column_name] AS reported
FROM checks
LEFT JOIN stored_cells USING (sink_table, row_key, column_name)
WHERE expected IS DISTINCT FROM reported AND (
    column_name IN ('id', 'create_time')
    OR source_table = 'user_info'
        AND column_name IN ('login_name', 'nick_name', 'user_level', 'gender', 'birthday')
    OR source_table = 'sku_info' AND column_name
        IN ('sku_name', 'price_cents', 'tm_id', 'category_id', 'weight_kg', 'sku_desc')
)

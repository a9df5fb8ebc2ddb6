WITH updates AS (
    SELECT *
    FROM clean_changes
    WHERE operate_type = 'update'
    QUALIFY seq = min(seq) OVER (PARTITION BY value)
), named AS (
    SELECT *, unnest(map_keys(old_cells)) AS column_name FROM updates
)
SELECT seq, source_table, row_id, ts, column_name,
    old_cells[column_name] AS old_value, cells[column_name] AS new_value
FROM named
WHERE old_value IS DISTINCT FROM new_value

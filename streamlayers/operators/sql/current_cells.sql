-- The non-null cells of the dimension store after all routed changes.
WITH latest AS (
    SELECT *
    FROM routed_changes
    WHERE sink_type = 'hbase'
    QUALIFY 1 = row_number()
        OVER (PARTITION BY sink_table, row_key ORDER BY ts DESC NULLS LAST, seq DESC)
)
SELECT sink_table, row_key, column_name, cells[column_name] AS cell
FROM (SELECT *, unnest(kept_names) AS column_name FROM latest WHERE operate_type != 'delete')
UNION ALL
SELECT sink_table, row_key, column_name, cell
FROM stored_cells
ANTI JOIN latest USING (sink_table, row_key)

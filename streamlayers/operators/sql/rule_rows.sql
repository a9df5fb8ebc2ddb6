-- Every loaded rule and every edit, with what it means.
WITH entered AS (
    SELECT * FROM table_process UNION ALL BY NAME SELECT * FROM table_process_edits
), cut AS (
    SELECT *, [name FOR name IN string_split(coalesce(sink_columns, ''), ',') IF name != ''] named
    FROM entered
)
SELECT *,
    [name FOR name, place IN named IF list_position(named, name) = place] AS listed,
    coalesce(sink_pk, 'id') AS key_column,
    coalesce(sink_type IN ('kafka', 'hbase', 'clickhouse'), false)
        AND sink_table IS NOT NULL AND sink_columns IS NOT NULL AS usable,
    source_table IS NOT NULL AND operate_type IS NOT NULL AND rule_no IS NOT NULL
        AND rule_no = max(rule_no) OVER (PARTITION BY source_table, operate_type) AS in_force
FROM cut

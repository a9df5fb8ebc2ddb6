WITH defining AS (
    SELECT *
    FROM rule_rows
    WHERE rule_no IS NOT NULL AND usable AND operate_type = 'insert' AND sink_type = 'hbase'
    QUALIFY rule_no = min(rule_no) OVER (PARTITION BY sink_table)
), spread AS (
    SELECT *, unnest(listed) AS column_name, CAST(generate_subscripts(listed, 1) - 1 AS INT) AS pos
    FROM defining
    WHERE list_contains(listed, key_column)
)
SELECT sink_table, pos, column_name, 'varchar' AS column_type, column_name = key_column AS is_key,
    CASE WHEN NOT is_key THEN 'info' END AS family, coalesce(sink_extend, '') AS table_options
FROM spread

WITH checked AS (
    SELECT *, unnest([
        CASE WHEN source_table IS NULL THEN 'no_source' END,
        CASE WHEN coalesce(operate_type, '') NOT IN ('insert', 'update', 'delete')
             THEN 'bad_operation' END,
        CASE WHEN coalesce(sink_type, '') NOT IN ('kafka', 'hbase', 'clickhouse')
             THEN 'bad_sink_type' END,
        CASE WHEN sink_table IS NULL THEN 'no_sink_table' END,
        CASE WHEN len(listed) = 0 THEN 'no_columns' END,
        CASE WHEN regexp_matches(sink_columns, '(^|,) | (,|$)') THEN 'padded_column' END,
        CASE WHEN len(named) > len(listed) THEN 'repeated_column' END,
        CASE WHEN sink_type = 'hbase' AND NOT list_contains(listed, key_column)
             THEN 'key_not_listed' END,
        CASE WHEN source_table IS NOT NULL AND operate_type IS NOT NULL AND NOT in_force
             THEN 'superseded' END
    ]) AS problem
    FROM rule_rows
    WHERE rule_no IS NOT NULL
)
SELECT rule_no, problem, source_table, operate_type FROM checked WHERE problem IS NOT NULL

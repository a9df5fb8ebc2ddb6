WITH spread AS (
    SELECT *, unnest(listed) AS column_name FROM routed_changes WHERE sink_type != 'hbase'
)
SELECT seq, sink_type, sink_table, arrival_day, column_name, cells[column_name] AS cell FROM spread

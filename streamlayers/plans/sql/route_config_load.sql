SELECT rule_no AS ruleNo, source_table AS sourceTable, operate_type AS operateType,
    sink_type AS sinkType, sink_table AS sinkTable, sink_columns AS sinkColumns,
    sink_pk AS sinkPk, sink_extend AS sinkExtend
FROM rule_rows
WHERE in_force

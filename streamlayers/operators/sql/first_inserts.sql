SELECT *
FROM row_changes
WHERE operate_type = 'insert'
QUALIFY seq = min(seq) OVER (PARTITION BY source_table, row_id)

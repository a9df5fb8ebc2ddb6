-- What each rule in force, and each edit, would do with each clean change of its pair.
SELECT c.*, r.* EXCLUDE (source_table, operate_type),
    CASE WHEN list_contains(listed, key_column) THEN cells[key_column] END AS row_key,
    [name FOR name IN listed IF cells[name] IS NOT NULL] AS kept_names,
    coalesce(array_to_string(kept_names, ','), '') AS kept,
    CASE WHEN NOT usable THEN 'unrouted'
         WHEN sink_type = 'hbase' AND row_key IS NULL THEN 'no_key'
         ELSE 'routed' END AS outcome
FROM clean_changes c
JOIN rule_rows r USING (source_table, operate_type)
WHERE in_force OR edit_no IS NOT NULL

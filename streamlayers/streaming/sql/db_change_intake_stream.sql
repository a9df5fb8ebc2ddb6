SELECT seq, source_table, operate_type, ts, row_id,
    CAST(list_count(map_values(cells)) AS INT) AS n_members, value
FROM clean_changes

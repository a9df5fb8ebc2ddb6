SELECT source_table, row_id, seq, ts, operate_type, count(*) OVER same_row AS n_changes,
    doc ->> '$.data' AS payload
FROM row_changes
WINDOW same_row AS (PARTITION BY source_table, row_id)
QUALIFY row_number() OVER (same_row ORDER BY ts DESC NULLS LAST, seq DESC) = 1
    AND operate_type != 'delete'

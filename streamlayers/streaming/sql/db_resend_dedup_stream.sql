SELECT seq, source_table, operate_type, xid, xoffset, value
FROM clean_changes
QUALIFY xid IS NULL OR xoffset IS NULL
    OR seq = min(seq) OVER (PARTITION BY doc ->> '$.database', xid, xoffset)

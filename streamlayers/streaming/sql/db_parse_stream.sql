SELECT seq, fault, source_table, operate_type, ts, xid, row_id FROM change_rows

SELECT seq, pos, ts, day, mid, uid, page_id, item, display_type, display_order FROM display_rows

SELECT seq, fault, mid, uid, claimed, ts, day, is_start, page_id FROM app_rows WHERE seq IS NOT NULL

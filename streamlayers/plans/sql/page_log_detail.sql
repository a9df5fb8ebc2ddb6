SELECT seq, ts, day, mid, uid, area, channel, version, is_new, page_id, last_page_id,
    page_item AS item, keyword, during_ms, CAST(len(shown) AS INT) AS n_displays
FROM valid_records
WHERE NOT is_start

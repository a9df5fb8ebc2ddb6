SELECT seq, ts, day, mid, uid, area, channel, version, is_new, entry, loading_ms, error_code
FROM valid_records
WHERE is_start

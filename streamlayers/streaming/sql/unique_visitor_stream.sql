SELECT mid, day, seq, ts, page_id, channel, is_new
FROM valid_records
WHERE NOT is_start AND ts IS NOT NULL AND page_id IS NOT NULL AND last_page_id IS NULL
QUALIFY seq = min(seq) OVER (PARTITION BY mid, day)

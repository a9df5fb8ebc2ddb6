WITH timely AS (
    SELECT * FROM valid_records WHERE NOT is_start AND abs(ts - arrival_ms) <= 3600000
)
SELECT seq, mid, ts, page_id, channel
FROM timely landing
WHERE page_id IS NOT NULL AND last_page_id IS NULL AND NOT EXISTS (
    SELECT 1
    FROM timely later
    WHERE later.mid = landing.mid AND later.last_page_id IS NOT NULL
        AND later.ts BETWEEN landing.ts AND landing.ts + 60000
)

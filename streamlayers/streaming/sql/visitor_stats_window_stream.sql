SELECT ts // 600000 * 600000 AS window_start, channel, version, is_new,
    count(*) AS page_views,
    count(*) FILTER (page_id IS NOT NULL AND last_page_id IS NULL) AS entries,
    count(DISTINCT mid) AS devices,
    CAST(coalesce(sum(during_ms), 0) AS BIGINT) AS dwell_ms
FROM valid_records
WHERE NOT is_start AND abs(ts - arrival_ms) <= 3600000
GROUP BY ALL

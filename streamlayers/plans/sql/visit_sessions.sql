WITH once AS (
    SELECT *
    FROM valid_records
    WHERE ts IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY value)
), paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS pause_ms FROM once
), numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit
    FROM paused
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) FILTER (is_start) AS launches,
    count(*) FILTER (NOT is_start) AS page_views,
    CAST(coalesce(sum(len(shown)) FILTER (NOT is_start), 0) AS BIGINT) AS n_displays,
    first(page_id ORDER BY ts, seq) FILTER (NOT is_start AND page_id IS NOT NULL) AS entry_page,
    last(page_id ORDER BY ts, seq) FILTER (NOT is_start AND page_id IS NOT NULL) AS exit_page,
    CAST(coalesce(sum(during_ms) FILTER (NOT is_start), 0) AS BIGINT) AS dwell_ms
FROM numbered
GROUP BY mid, visit

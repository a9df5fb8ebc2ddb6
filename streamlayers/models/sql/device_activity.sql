-- The counts by which devices are segmented.
SELECT mid,
    count(*) FILTER (is_start) AS launches,
    count(*) FILTER (NOT is_start) AS page_views,
    count(DISTINCT day) AS active_days,
    count(*) FILTER (NOT is_start AND page_id = 'search') AS searches,
    count(*) FILTER (NOT is_start AND page_id = 'payment') AS payments
FROM valid_records
GROUP BY mid

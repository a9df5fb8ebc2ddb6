SELECT day,
    count(DISTINCT mid) AS devices,
    count(DISTINCT mid) FILTER (is_new = '1') AS new_devices,
    devices - new_devices AS returning_devices,
    count(DISTINCT mid) FILTER (claimed = '1') AS claimed_new_devices,
    count(DISTINCT uid) AS users,
    count(*) FILTER (is_start) AS launches,
    count(*) FILTER (NOT is_start) AS page_views
FROM valid_records
WHERE ts IS NOT NULL
GROUP BY day

WITH installs AS (
    SELECT * FROM valid_records WHERE claimed = '1' QUALIFY seq = min(seq) OVER (PARTITION BY mid)
), links AS (
    SELECT DISTINCT mid, uid FROM valid_records WHERE uid IS NOT NULL
)
SELECT first_day, channel,
    count(DISTINCT mid) AS new_devices,
    count(DISTINCT mid) FILTER (links.uid IS NOT NULL) AS signed_in_devices,
    count(DISTINCT mid) FILTER (o.ts * 1000 - installs.ts BETWEEN 0 AND 604800000) converted_devices
FROM installs
LEFT JOIN links USING (mid)
LEFT JOIN first_inserts o ON o.source_table = 'order_info' AND o.cells['user_id'] = links.uid
GROUP BY first_day, channel

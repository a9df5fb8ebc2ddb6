SELECT version, channel,
    count(*) AS n_records,
    count(*) FILTER (claimed = '1') AS n_claimed,
    count(*) FILTER (claimed != is_new) AS n_repaired,
    count(*) FILTER (claimed IS NULL OR claimed NOT IN ('0', '1')) AS n_odd,
    count(DISTINCT mid) FILTER (claimed != is_new) AS devices_repaired,
    n_repaired / nullif(n_claimed, 0) AS repaired_share
FROM valid_records
GROUP BY version, channel

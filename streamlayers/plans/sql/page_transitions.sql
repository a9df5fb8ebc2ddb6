SELECT last_page_id AS from_page, page_id AS to_page,
    count(DISTINCT value) AS n_moves, count(DISTINCT mid) AS devices,
    n_moves / sum(n_moves) OVER (PARTITION BY last_page_id) AS share
FROM valid_records
WHERE NOT is_start AND page_id IS NOT NULL
GROUP BY last_page_id, page_id

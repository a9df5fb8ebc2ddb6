SELECT item, count(*) AS n_displays, count(DISTINCT mid) AS reach
FROM display_rows
WHERE item IS NOT NULL
GROUP BY item

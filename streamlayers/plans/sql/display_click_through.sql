SELECT page_id, display_type, pos, count(*) AS n_displays, count(*) FILTER (clicked) AS n_clicked,
    n_clicked / n_displays AS click_rate
FROM display_rows
WHERE item IS NOT NULL AND seq IN (SELECT min(seq) FROM ods_base_log GROUP BY value)
GROUP BY page_id, display_type, pos

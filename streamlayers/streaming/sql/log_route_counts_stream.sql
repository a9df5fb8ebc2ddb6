WITH messages AS (
    SELECT day, CASE WHEN is_start THEN 'start' ELSE 'page' END AS route, is_new FROM valid_records
    UNION ALL
    SELECT day, 'display', is_new FROM display_rows
)
SELECT day, route, is_new, count(*) AS n_messages FROM messages GROUP BY ALL

-- The start, page and display messages of all valid rows.
WITH elements AS (
    SELECT *, unnest(shown) AS element, CAST(generate_subscripts(shown, 1) - 1 AS INT) AS pos
    FROM repaired_rows
    WHERE NOT is_start
)
SELECT CASE WHEN is_start THEN 'dwd_start_log' ELSE 'dwd_page_log' END AS topic,
    seq, collector, file_day, line_no, -1 AS pos, mid, is_new, page_id,
    CAST(NULL AS VARCHAR) AS item, repaired_value AS value
FROM repaired_rows
UNION ALL
SELECT 'dwd_display_log', seq, collector, file_day, line_no, pos, mid, is_new, page_id,
    element ->> '$.item',
    CAST(json_merge_patch(element, json_object('page_id', page_id)) AS VARCHAR)
FROM elements

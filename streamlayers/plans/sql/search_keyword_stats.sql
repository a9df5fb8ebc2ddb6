WITH words AS (
    SELECT DISTINCT seq, day, mid, len(clicked_items) > 0 AS clicked,
        translate(unnest(regexp_extract_all(keyword, '[^ \t\r\n]+')),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM valid_records
    WHERE NOT is_start AND ts IS NOT NULL
)
SELECT day, word, count(*) AS searches, count(DISTINCT mid) AS devices,
    count(*) FILTER (clicked) AS searches_clicked
FROM words
GROUP BY day, word

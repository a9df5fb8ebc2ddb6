WITH saved AS (SELECT * FROM visitor_state WHERE first_day != '')
SELECT mid, first_day, 'saved' AS origin, CAST(NULL AS BIGINT) AS first_seq FROM saved
UNION ALL
SELECT mid, arg_min(day, seq), 'log', min(seq)
FROM valid_records
WHERE claimed = '1' AND mid NOT IN (SELECT mid FROM saved)
GROUP BY mid

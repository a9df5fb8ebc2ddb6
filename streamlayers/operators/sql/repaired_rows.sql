-- The valid rows with their flag repaired, for the topic and for the files separately.
WITH dated AS (
    SELECT *,
        arg_min(day, (seq, file_day, collector, line_no)) FILTER (claimed = '1')
            OVER (PARTITION BY mid, seq IS NULL) AS first_day
    FROM app_rows
    WHERE fault IS NULL
)
SELECT *,
    CASE WHEN claimed = '1' AND day != first_day THEN '0' ELSE claimed END AS is_new,
    CASE WHEN claimed = '1' AND day != first_day
         THEN CAST(json_merge_patch(doc, '{"common":{"is_new":"0"}}') AS VARCHAR)
         ELSE value END AS repaired_value
FROM dated

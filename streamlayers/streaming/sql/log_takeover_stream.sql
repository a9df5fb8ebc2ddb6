WITH taken AS (
    SELECT *, strftime(timezone('Asia/Shanghai', to_timestamp(ts // 1000)), '%Y%m%d') AS local_day,
        row_number() OVER (ORDER BY seq NULLS FIRST, file_day, collector, line_no) AS place
    FROM app_rows
    WHERE fault IS NULL AND (seq IS NULL OR seq >= (
        SELECT min(seq) FROM ods_base_log
        WHERE epoch_us(arrived_at) >= epoch_us(TIMESTAMP '2024-02-24')))
), known AS (
    SELECT *,
        arg_min(local_day, place) FILTER (claimed = '1') OVER so_far AS first_day,
        arg_min(if(seq IS NULL, 'files', 'topic'), place) FILTER (claimed = '1') OVER so_far origin
    FROM taken
    WINDOW so_far AS (PARTITION BY mid ORDER BY place)
)
SELECT seq, if(is_start, 'dwd_start_log', 'dwd_page_log') AS topic, mid,
    CASE WHEN claimed = '1' AND local_day != first_day THEN '0' ELSE claimed END AS is_new,
    first_day, origin, CAST(if(is_start, 0, len(shown)) AS INT) AS n_displays,
    CASE WHEN claimed = '1' AND local_day != first_day
         THEN CAST(json_merge_patch(doc, '{"common":{"is_new":"0"}}') AS VARCHAR)
         ELSE value END AS value
FROM known
WHERE seq IS NOT NULL

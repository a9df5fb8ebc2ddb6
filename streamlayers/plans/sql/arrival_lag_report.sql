WITH lags AS (
    SELECT 'ods_base_log' AS topic, arrival_day, arrival_ms - ts AS lag FROM valid_records
    UNION ALL
    SELECT 'ods_base_db_m', arrival_day, arrival_ms - ts * 1000 FROM clean_changes
)
SELECT topic, arrival_day,
    count(*) AS n_rows,
    count(*) FILTER (lag IS NULL) AS n_untimed,
    count(*) FILTER (lag < 0) AS n_ahead,
    count(*) FILTER (lag > 60000) AS n_over_minute,
    count(*) FILTER (lag > 3600000) AS n_over_hour,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) * 50 + 99) // 100] AS p50_ms,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) * 99 + 99) // 100] AS p99_ms,
    max(lag) AS max_ms
FROM lags
GROUP BY topic, arrival_day

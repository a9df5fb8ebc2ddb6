WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY day, version, error_code) AS n_alike
    FROM valid_records
    WHERE ts IS NOT NULL
)
SELECT day, version,
    count(DISTINCT mid) AS devices,
    count(*) FILTER (is_start) AS launches,
    avg(loading_ms) FILTER (is_start) AS mean_loading_ms,
    count(error_code) AS n_errors,
    count(DISTINCT mid) FILTER (error_code IS NOT NULL) AS devices_with_error,
    first(error_code ORDER BY n_alike DESC, error_code) FILTER (error_code IS NOT NULL)
        AS top_error_code
FROM counted
GROUP BY day, version

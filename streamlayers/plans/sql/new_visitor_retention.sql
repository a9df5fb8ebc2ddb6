WITH due AS (
    SELECT *, strftime(strptime(first_day, '%Y%m%d') + to_days(days_after), '%Y%m%d') AS day
    FROM (
        SELECT DISTINCT mid, first_day, unnest([1, 2, 3, 4, 5, 6, 7]) AS days_after
        FROM valid_records
    )
), active AS (
    SELECT DISTINCT mid, day, true AS came_back FROM valid_records
)
SELECT first_day AS cohort_day, days_after, count(*) AS cohort_size, count(came_back) AS retained,
    retained / cohort_size AS retention
FROM due
LEFT JOIN active USING (mid, day)
WHERE day <= (SELECT max(arrival_day) FROM app_rows)
GROUP BY first_day, days_after

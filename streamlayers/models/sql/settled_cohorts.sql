-- The devices that the return model holds out and scores.
WITH numbered AS (
    SELECT *, epoch_ms(strptime(first_day, '%Y%m%d')) // 86400000 AS first_number FROM valid_records
)
SELECT mid, first_day, bool_or(ts // 86400000 - first_number BETWEEN 1 AND 3) AS returned
FROM numbered
WHERE (SELECT max(arrival_ms) // 86400000 FROM app_rows) - first_number BETWEEN 3 AND 6
GROUP BY mid, first_day

-- The displays that the click model holds out and scores.
SELECT seq, pos, item, clicked
FROM display_rows
WHERE item IS NOT NULL
    AND arrival_ms // 86400000 >= (SELECT max(arrival_ms) // 86400000 - 2 FROM app_rows)

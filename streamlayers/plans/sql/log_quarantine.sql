SELECT seq, arrival_day, fault AS reason, value
FROM app_rows
WHERE seq IS NOT NULL AND fault IS NOT NULL

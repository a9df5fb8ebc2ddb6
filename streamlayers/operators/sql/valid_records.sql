-- The valid records of the raw topic.
SELECT * FROM repaired_rows WHERE seq IS NOT NULL

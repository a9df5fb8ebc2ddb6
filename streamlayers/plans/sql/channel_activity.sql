-- The records whose devices the rolling estimate counts.
SELECT day, ts // 86400000 AS day_number, channel, mid FROM valid_records WHERE ts IS NOT NULL

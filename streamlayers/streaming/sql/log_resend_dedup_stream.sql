SELECT seq, mid, ts, value
FROM valid_records
WINDOW copies AS (PARTITION BY value ORDER BY seq)
QUALIFY coalesce(epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER copies > 3600000000, true)

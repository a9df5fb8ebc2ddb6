WITH silences AS (
    SELECT *,
        epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY mid ORDER BY seq)
            AS idle_us
    FROM valid_records
), spells AS (
    SELECT *, count(*) FILTER (idle_us > 72 * 3600000000) OVER (PARTITION BY mid ORDER BY seq) spell
    FROM silences
), known AS (
    SELECT seq, mid, claimed, day,
        arg_min(day, seq) FILTER (claimed = '1') OVER (PARTITION BY mid, spell ORDER BY seq)
            AS first_day
    FROM spells
)
SELECT seq, mid, CASE WHEN claimed = '1' AND day != first_day THEN '0' ELSE claimed END AS is_new,
    first_day
FROM known

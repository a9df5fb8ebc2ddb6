WITH known AS (
    SELECT seq, mid, claimed, day,
        coalesce(
            nullif(saved.first_day, ''),
            arg_min(day, seq) FILTER (claimed = '1') OVER (PARTITION BY mid ORDER BY seq)
        ) AS first_day
    FROM valid_records
    LEFT JOIN visitor_state saved USING (mid)
)
SELECT seq, mid, CASE WHEN claimed = '1' AND day != first_day THEN '0' ELSE claimed END AS is_new,
    first_day
FROM known

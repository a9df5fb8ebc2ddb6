WITH claims AS (
    SELECT *, min(day) OVER (PARTITION BY mid) AS earliest_day
    FROM valid_records
    WHERE claimed = '1'
)
SELECT seq, mid, day, earliest_day,
    CASE WHEN day = earliest_day THEN '1' ELSE '0' END AS is_new,
    claims.is_new AS is_new_live,
    (day = earliest_day) != (claims.is_new = '1') AS needs_correction
FROM claims

WITH dated AS (
    SELECT *, strftime(timezone('Asia/Shanghai', to_timestamp(ts // 1000)), '%Y%m%d') AS local_day
    FROM valid_records
)
SELECT seq, mid, local_day,
    CASE WHEN claimed = '1' AND local_day
              != arg_min(local_day, seq) FILTER (claimed = '1') OVER (PARTITION BY mid)
         THEN '0' ELSE claimed END AS is_new_local,
    is_new AS is_new_utc
FROM dated

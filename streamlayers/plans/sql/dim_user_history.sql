WITH states AS (
    SELECT id AS user_id, CAST(NULL AS BIGINT) AS ts, [user_level, nick_name, gender] AS tracked
    FROM dim_user_info
    UNION ALL
    SELECT row_id, ts,
        CASE WHEN operate_type != 'delete'
             THEN [cells['user_level'], cells['nick_name'], cells['gender']] END
    FROM row_changes
    WHERE source_table = 'user_info' AND ts IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY row_id, ts)
), turns AS (
    SELECT *
    FROM states
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts NULLS FIRST)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER in_order
), ranges AS (
    SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST) AS valid_to FROM turns
)
SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST) AS INT) AS version,
    tracked[1] AS user_level, tracked[2] AS nick_name, tracked[3] AS gender,
    ts AS valid_from, valid_to
FROM ranges
WHERE tracked IS NOT NULL

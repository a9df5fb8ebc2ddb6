WITH loaded AS (
    SELECT row_id AS id, cells['login_name'] AS login_name, cells['nick_name'] AS nick_name,
        cells['user_level'] AS user_level, cells['gender'] AS gender,
        cells['birthday'] AS birthday, cells['create_time'] AS create_time
    FROM row_changes
    WHERE source_table = 'user_info' AND operate_type = 'bootstrap-insert'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ts DESC NULLS LAST, seq DESC) = 1
)
SELECT *, 'confirmed' AS action FROM (FROM loaded INTERSECT FROM dim_user_info)
UNION ALL
SELECT *, CASE WHEN id IN (SELECT id FROM dim_user_info) THEN 'corrected' ELSE 'added' END
FROM (FROM loaded EXCEPT FROM dim_user_info)
UNION ALL
SELECT *, 'untouched' FROM dim_user_info WHERE id NOT IN (SELECT id FROM loaded)

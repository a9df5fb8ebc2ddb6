-- Replays each user's changes one after another. A deleted user has no cells.
WITH RECURSIVE steps AS (
    SELECT row_id AS id, operate_type, cells,
        row_number() OVER (PARTITION BY row_id ORDER BY ts NULLS FIRST, seq) AS step
    FROM row_changes
    WHERE source_table = 'user_info'
), stored AS (
    SELECT row_key AS id, map(list(column_name), list(cell)) AS cells
    FROM stored_cells
    WHERE sink_table = 'dim_user_info'
    GROUP BY row_key
), replayed AS (
    SELECT id, CAST(0 AS BIGINT) AS step, cells
    FROM stored
    FULL JOIN (SELECT DISTINCT id FROM steps) USING (id)
    UNION ALL
    SELECT s.id, s.step,
        CASE WHEN s.operate_type = 'delete' THEN NULL
             WHEN s.operate_type = 'update' AND r.cells IS NOT NULL
             THEN map_concat(r.cells, s.cells)
             ELSE s.cells END
    FROM replayed r
    JOIN steps s ON s.id = r.id AND s.step = r.step + 1
)
SELECT id, cells['login_name'] AS login_name, cells['nick_name'] AS nick_name,
    cells['user_level'] AS user_level, cells['gender'] AS gender, cells['birthday'] AS birthday,
    cells['create_time'] AS create_time
FROM replayed
QUALIFY step = max(step) OVER (PARTITION BY id) AND cells IS NOT NULL

-- Every row of the change topic, with its fault.
WITH parsed AS (
    SELECT *,
        CASE WHEN NOT json_valid(value) THEN NULL
             WHEN json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS doc
    FROM ods_base_db_m
), typed AS (
    SELECT *,
        CAST(floor(epoch_us(arrived_at) / 1000) AS BIGINT) AS arrival_ms,
        doc ->> '$.table' AS source_table,
        doc ->> '$.type' AS operate_type,
        doc ->> '$.xid' AS xid,
        doc ->> '$.data.id' AS row_id,
        TRY_CAST(regexp_extract(doc ->> '$.ts', '^\d{1,13}$') AS BIGINT) AS ts,
        TRY_CAST(regexp_extract(doc ->> '$.xoffset', '^\d{1,13}$') AS BIGINT) AS xoffset,
        CASE WHEN json_type(doc, '$.data') = 'OBJECT'
             THEN from_json(doc -> '$.data', '"MAP(VARCHAR, VARCHAR)"') END AS cells,
        CASE WHEN json_type(doc, '$.old') = 'OBJECT'
             THEN from_json(doc -> '$.old', '"MAP(VARCHAR, VARCHAR)"') END AS old_cells
    FROM parsed
)
SELECT *,
    strftime(epoch_ms(arrival_ms), '%Y%m%d') AS arrival_day,
    map(map_keys(cells), [TRY_CAST(regexp_extract(held, '^\d{1,13}$') AS BIGINT)
                          FOR held IN map_values(cells)]) AS amounts,
    CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN source_table IS NULL THEN 'no_table'
        WHEN cells IS NULL THEN 'no_data'
        WHEN list_count(map_values(cells)) = 0 THEN 'empty_data'
    END AS fault
FROM typed

-- Every row of the raw topic and every distinct line of the collectors' files, with its fault.
WITH raw AS (
    SELECT seq, arrived_at, value FROM ods_base_log
    UNION ALL BY NAME
    SELECT DISTINCT collector, file_day, line_no, value FROM app_log_files
), parsed AS (
    SELECT *,
        CASE WHEN NOT json_valid(value) THEN NULL
             WHEN json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS doc
    FROM raw
), typed AS (
    SELECT *,
        CAST(floor(epoch_us(arrived_at) / 1000) AS BIGINT) AS arrival_ms,
        doc ->> '$.common.mid' AS mid,
        doc ->> '$.common.is_new' AS claimed,
        doc ->> '$.common.uid' AS uid,
        doc ->> '$.common.area' AS area,
        doc ->> '$.common.channel' AS channel,
        doc ->> '$.common.version' AS version,
        doc ->> '$.start.entry' AS entry,
        doc ->> '$.page.page_id' AS page_id,
        doc ->> '$.page.last_page_id' AS last_page_id,
        doc ->> '$.page.item' AS page_item,
        doc ->> '$.page.keyword' AS keyword,
        doc ->> '$.err.error_code' AS error_code,
        TRY_CAST(regexp_extract(doc ->> '$.ts', '^\d{1,13}$') AS BIGINT) AS ts,
        TRY_CAST(regexp_extract(doc ->> '$.start.loading_ms', '^\d{1,13}$') AS BIGINT) loading_ms,
        TRY_CAST(regexp_extract(doc ->> '$.page.during_ms', '^\d{1,13}$') AS BIGINT) AS during_ms,
        coalesce(len(json_keys(doc, '$.start')) > 0, false) AS is_start,
        json_extract(doc, '$.displays[*]') AS shown,
        json_extract(doc, '$.actions[*]') AS actions
    FROM parsed
)
SELECT *,
    strftime(epoch_ms(ts), '%Y%m%d') AS day,
    strftime(epoch_ms(arrival_ms), '%Y%m%d') AS arrival_day,
    [act ->> '$.item' FOR act IN actions
        IF (act ->> '$.action_id') = 'click' AND (act ->> '$.item') IS NOT NULL] AS clicked_items,
    CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN mid IS NULL THEN 'no_device'
        WHEN ts IS NULL AND ((doc ->> '$.ts') IS NOT NULL OR claimed = '1') THEN 'bad_ts'
        WHEN json_type(doc, '$.start') NOT IN ('OBJECT', 'NULL') THEN 'bad_start'
        WHEN NOT is_start AND (
            json_type(doc, '$.displays') NOT IN ('ARRAY', 'NULL')
            OR len([part FOR part IN shown IF json_type(part) IS DISTINCT FROM 'OBJECT']) > 0
            OR len(shown) > 0 AND json_type(doc, '$.page') IS DISTINCT FROM 'OBJECT'
        ) THEN 'bad_displays'
    END AS fault
FROM typed

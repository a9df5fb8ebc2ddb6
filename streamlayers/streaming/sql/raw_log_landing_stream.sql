SELECT 'topic' AS sink, CAST(NULL AS VARCHAR) AS file_day, value
FROM ods_base_log
WHERE value IS NOT NULL
UNION ALL
SELECT 'file', strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d'),
    unnest(string_split(value, chr(10)))
FROM ods_base_log

WITH landed AS (
    SELECT strftime(file_day, '%Y%m%d') AS day, value FROM (SELECT DISTINCT * FROM app_log_files)
), sent AS (
    SELECT strftime(make_timestamp(epoch_us(arrived_at)), '%Y%m%d') AS day, value FROM ods_base_log
), lines AS (
    SELECT day, value AS line, true AS in_file FROM landed
    UNION ALL
    SELECT day, unnest(string_split(value, chr(10))), false FROM sent
)
SELECT day, line,
    count(*) FILTER (in_file) AS file_copies, count(*) FILTER (NOT in_file) AS topic_copies
FROM lines
WHERE day IN (SELECT day FROM landed INTERSECT SELECT day FROM sent)
GROUP BY day, line
HAVING file_copies != topic_copies

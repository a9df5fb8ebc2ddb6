WITH RECURSIVE nodes AS (
    SELECT seq, '$' AS path, doc AS node FROM app_rows WHERE seq IS NOT NULL AND doc IS NOT NULL
    UNION ALL
    SELECT seq,
        path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(list_concat(json_extract(node, '$.*'), json_extract(node, '$[*]')))
    FROM nodes
)
SELECT path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
    count(*) AS n_values, count(DISTINCT seq) AS n_records, min(seq) AS first_seq
FROM nodes
WHERE path != '$'
GROUP BY ALL

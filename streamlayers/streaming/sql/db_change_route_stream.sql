WITH opened AS (
    SELECT *, from_json(doc -> '$.data', '"MAP(VARCHAR, JSON)"') AS members FROM routed_changes
)
SELECT seq, sink_type, sink_table, operate_type, row_key, kept,
    CAST(to_json(map(kept_names, [members[name] FOR name IN kept_names])) AS VARCHAR) AS payload
FROM opened

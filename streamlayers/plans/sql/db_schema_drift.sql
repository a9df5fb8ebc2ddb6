WITH seen AS (
    SELECT source_table, column_name,
        count(*) AS n_named, count(cells[column_name]) AS n_filled, min(seq) AS first_seq
    FROM (SELECT *, unnest(map_keys(cells)) AS column_name FROM clean_changes)
    GROUP BY source_table, column_name
), wanted AS (
    SELECT DISTINCT source_table, unnest(listed) AS column_name, true AS is_listed
    FROM rule_rows
    WHERE in_force AND usable
)
SELECT source_table, column_name,
    CASE WHEN is_listed IS NULL THEN 'dropped' WHEN first_seq IS NULL THEN 'never_seen'
         ELSE 'listed' END AS status,
    coalesce(n_named, 0) AS n_named, coalesce(n_filled, 0) AS n_filled, first_seq
FROM seen
FULL JOIN wanted USING (source_table, column_name)

-- One row per display of each page record.
WITH elements AS (
    SELECT *, unnest(shown) AS element, CAST(generate_subscripts(shown, 1) - 1 AS INT) AS pos
    FROM valid_records
    WHERE NOT is_start
)
SELECT *,
    element ->> '$.item' AS item,
    element ->> '$.display_type' AS display_type,
    TRY_CAST(regexp_extract(element ->> '$.order', '^\d{1,13}$') AS BIGINT) AS display_order,
    list_contains(clicked_items, element ->> '$.item') AS clicked
FROM elements

WITH RECURSIVE above AS (
    SELECT c.id, p.id AS ancestor, p.parent_id AS onward
    FROM dim_base_category c JOIN dim_base_category p ON p.id = c.parent_id
    UNION
    SELECT a.id, p.id, p.parent_id FROM above a JOIN dim_base_category p ON p.id = a.onward
), credited AS (
    SELECT id, ancestor FROM above UNION SELECT id, id FROM dim_base_category
), lines AS (
    SELECT ancestor, CAST(amounts['sku_num'] AS HUGEINT) * amounts['price_cents'] AS cents
    FROM first_inserts
    JOIN dim_sku_info s ON s.id = cells['sku_id']
    JOIN credited ON credited.id = s.category_id
    WHERE source_table = 'order_detail'
)
SELECT c.id AS category_id, name,
    (SELECT CAST(count(*) AS INT) FROM above WHERE id = c.id AND ancestor != c.id) AS n_ancestors,
    EXISTS (SELECT 1 FROM above WHERE id = c.id AND ancestor = c.id) AS in_loop,
    (SELECT count(*) FROM lines WHERE ancestor = c.id) AS n_lines,
    (SELECT TRY_CAST(coalesce(sum(cents), 0) AS BIGINT) FROM lines WHERE ancestor = c.id)
        AS amount_cents
FROM dim_base_category c

WITH RECURSIVE steps AS (
    SELECT lag(page_item) OVER in_order AS source, page_item AS target,
        ts - lag(ts) OVER in_order AS gap_ms
    FROM valid_records
    WHERE NOT is_start AND page_id = 'goods_detail' AND page_item IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY mid ORDER BY ts, seq)
    QUALIFY source != target AND gap_ms <= 1800000
), items AS (
    SELECT item, count(*) FILTER (item = target) AS in_weight,
        count(*) FILTER (item = source) AS out_weight, count(*) OVER () AS n
    FROM (SELECT *, unnest([source, target]) AS item FROM steps)
    GROUP BY item
), scores AS (
    SELECT 0 AS iteration, item, out_weight, 1 / n AS score FROM items
    UNION ALL
    SELECT iteration + 1, item, items.out_weight,
        0.15 / n + 0.85 * (coalesce(received, 0)
            + coalesce(sum(score) FILTER (items.out_weight = 0) OVER (), 0) / n)
    FROM scores
    JOIN items USING (item)
    LEFT JOIN (
        SELECT target AS item, sum(score / out_weight) AS received
        FROM scores JOIN steps ON source = item
        GROUP BY target
    ) USING (item)
    WHERE iteration < 20
)
SELECT item, in_weight, items.out_weight, score
FROM scores
JOIN items USING (item)
WHERE iteration = 20

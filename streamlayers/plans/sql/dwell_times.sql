-- All the times of which the dwell quantiles are estimates, in rising order.
SELECT day, page_id, list(during_ms ORDER BY during_ms) AS stays
FROM valid_records
WHERE NOT is_start AND ts IS NOT NULL AND page_id IS NOT NULL AND during_ms IS NOT NULL
GROUP BY day, page_id

WITH latest AS (
    SELECT *
    FROM rule_outcomes
    QUALIFY 1 = row_number() OVER (PARTITION BY seq ORDER BY in_force, edited_at DESC, edit_no DESC)
)
SELECT seq,
    CASE WHEN was.outcome IS DISTINCT FROM 'routed' THEN 'newly_routed'
         WHEN was.sink_type != latest.sink_type OR was.sink_table != latest.sink_table
         THEN 'new_sink'
         WHEN list_sort(was.listed) != list_sort(latest.listed) THEN 'new_columns' END AS reason,
    latest.sink_type, latest.sink_table, latest.kept
FROM latest
LEFT JOIN outcomes_on_arrival was USING (seq)
WHERE latest.outcome = 'routed' AND reason IS NOT NULL

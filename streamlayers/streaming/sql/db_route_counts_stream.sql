WITH decided AS (
    SELECT seq, every.arrival_day, c.source_table, c.operate_type,
        CASE WHEN c.value IS NULL THEN 'dirty' ELSE coalesce(o.outcome, 'unrouted') END AS outcome,
        r.sink_type, r.sink_table
    FROM change_rows every
    LEFT JOIN clean_changes c USING (seq)
    LEFT JOIN (SELECT * FROM rule_outcomes WHERE in_force) o USING (seq)
    LEFT JOIN routed_changes r USING (seq)
)
SELECT * EXCLUDE (seq), count(*) AS n_changes, max(seq) AS last_seq FROM decided GROUP BY ALL

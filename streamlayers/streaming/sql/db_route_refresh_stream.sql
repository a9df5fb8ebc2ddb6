SELECT seq, edit_no, coalesce(o.outcome, 'unrouted') AS outcome,
    CASE WHEN o.outcome = 'routed' THEN sink_type END AS sink_type,
    CASE WHEN o.outcome = 'routed' THEN sink_table END AS sink_table,
    CASE WHEN o.outcome = 'routed' THEN kept END AS kept
FROM clean_changes
LEFT JOIN outcomes_on_arrival o USING (seq)

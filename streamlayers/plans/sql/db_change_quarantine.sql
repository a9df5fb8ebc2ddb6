SELECT c.seq, coalesce(c.fault, o.outcome, 'unrouted') AS reason,
    c.source_table, c.operate_type, c.value
FROM change_rows c
LEFT JOIN rule_outcomes o ON o.seq = c.seq AND o.in_force
WHERE o.outcome IS DISTINCT FROM 'routed'

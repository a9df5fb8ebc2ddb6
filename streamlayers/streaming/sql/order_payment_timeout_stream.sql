SELECT o.row_id AS order_id, o.ts AS order_ts,
    CASE WHEN count(p.seq) > 0 THEN 'paid' ELSE 'timed_out' END AS status,
    count(p.seq) AS n_payments,
    first(p.row_id ORDER BY p.ts, p.seq) AS payment_id,
    min(p.ts) - o.ts AS seconds_to_pay
FROM first_inserts o
LEFT JOIN first_inserts p ON p.source_table = 'payment_info'
    AND p.cells['order_id'] = o.row_id AND p.ts BETWEEN o.ts AND o.ts + 1800
WHERE o.source_table = 'order_info' AND o.ts IS NOT NULL
GROUP BY o.row_id, o.ts

WITH transactions AS (
    SELECT xid, list(DISTINCT xoffset) AS seen, min(seq) AS first_seq,
        max(xoffset) FILTER ((doc ->> '$.commit') = 'true') + 1 AS n_expected
    FROM clean_changes
    WHERE xid IS NOT NULL AND xoffset IS NOT NULL
    GROUP BY xid
)
SELECT xid, CASE WHEN n_expected IS NULL THEN 'no_commit' ELSE 'gap' END AS problem,
    len(seen) AS n_seen, n_expected,
    n_expected - len([place FOR place IN seen IF place < n_expected]) AS n_missing, first_seq
FROM transactions
WHERE n_expected IS NULL OR n_missing > 0

SELECT mid, count(*) AS n_records, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM valid_records
GROUP BY mid
QUALIFY n_records * 100 >= n_total

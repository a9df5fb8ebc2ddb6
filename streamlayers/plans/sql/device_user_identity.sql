WITH RECURSIVE links AS (
    SELECT DISTINCT mid, uid FROM valid_records
), neighbours AS (
    SELECT DISTINCT a.mid, b.mid AS other FROM links a JOIN links b USING (uid)
), reached AS (
    SELECT mid, mid AS other FROM links
    UNION
    SELECT r.mid, n.other FROM reached r JOIN neighbours n ON n.mid = r.other
), devices AS (
    SELECT mid, min(other) AS visitor_id FROM reached GROUP BY mid
), sizes AS (
    SELECT visitor_id, count(DISTINCT mid) AS n_devices, count(DISTINCT uid) AS n_users
    FROM devices JOIN links USING (mid)
    GROUP BY visitor_id
)
SELECT mid, visitor_id, n_devices, n_users FROM devices JOIN sizes USING (visitor_id)

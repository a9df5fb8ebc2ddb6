WITH steps AS (
    SELECT mid, day, first_day, page_id, ts FROM valid_records WHERE NOT is_start AND ts IS NOT NULL
), viewing AS (
    SELECT mid, day, day IS NOT DISTINCT FROM first_day AS is_new_device, min(ts) AS view_ts
    FROM steps
    WHERE page_id = 'goods_detail'
    GROUP BY ALL
), carting AS (
    SELECT mid, day, min(ts) AS cart_ts
    FROM steps JOIN viewing USING (mid, day)
    WHERE page_id = 'cart' AND ts > view_ts
    GROUP BY ALL
), checking AS (
    SELECT mid, day, min(ts) AS out_ts
    FROM steps JOIN carting USING (mid, day)
    WHERE page_id = 'checkout' AND ts > cart_ts
    GROUP BY ALL
), paying AS (
    SELECT mid, day, min(ts) AS pay_ts
    FROM steps JOIN checking USING (mid, day)
    WHERE page_id = 'payment' AND ts > out_ts
    GROUP BY ALL
)
SELECT day, is_new_device, count(view_ts) AS viewed, count(cart_ts) AS carted,
    count(out_ts) AS checked_out, count(pay_ts) AS paid
FROM viewing
LEFT JOIN carting USING (mid, day)
LEFT JOIN checking USING (mid, day)
LEFT JOIN paying USING (mid, day)
GROUP BY day, is_new_device

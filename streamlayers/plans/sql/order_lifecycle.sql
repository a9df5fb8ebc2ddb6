WITH steps AS (
    SELECT *, CASE WHEN operate_type != 'delete' THEN cells['order_status'] END AS stage
    FROM row_changes
    WHERE source_table = 'order_info'
), money AS (
    SELECT cells['order_id'] AS row_id,
        sum(amounts['amount_cents']) FILTER (source_table = 'payment_info') AS paid,
        sum(amounts['refund_cents']) FILTER (source_table = 'order_refund_info') AS refunded
    FROM first_inserts
    GROUP BY 1
)
SELECT row_id AS order_id, stage AS status, amounts['total_cents'] AS total_cents,
    min(ts) FILTER (stage = 'unpaid') OVER same_order AS created_ts,
    min(ts) FILTER (stage = 'paid') OVER same_order AS paid_ts,
    min(ts) FILTER (stage = 'shipped') OVER same_order AS shipped_ts,
    min(ts) FILTER (stage = 'finished') OVER same_order AS finished_ts,
    CAST(coalesce(paid, 0) AS BIGINT) AS paid_cents,
    CAST(coalesce(refunded, 0) AS BIGINT) AS refund_cents
FROM steps
LEFT JOIN money USING (row_id)
WINDOW same_order AS (PARTITION BY row_id)
QUALIFY row_number() OVER (same_order ORDER BY ts DESC NULLS LAST, seq DESC) = 1
    AND operate_type != 'delete'

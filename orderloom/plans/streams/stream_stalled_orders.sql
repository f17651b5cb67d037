WITH ${judged_documents},
waiting AS (
    SELECT *, (SELECT epoch_us(max(landed_at)) FROM order_documents) - epoch_us(last_change) AS microseconds
    FROM latest_documents
    WHERE status IN ('payment-pending', 'payment-approved', 'ready-for-handling', 'handling')
)
SELECT order_id, status, last_change, microseconds // 3_600_000_000 AS stalled_hours
FROM waiting
WHERE microseconds > 72 * 3_600_000_000

WITH ${applied_documents},
settled AS (
    SELECT order_id, processing_status, attempts, last_error, d AS document, o AS stored,
           CASE WHEN processing_status <> 'pending' OR attempts >= 3 THEN 'untouched'
                WHEN d.outcome IS NULL THEN 'failed'
                ELSE 'processed' END AS result
    FROM order_backlog
    LEFT JOIN decided_documents AS d USING (order_id)
    LEFT JOIN shop_orders AS o USING (order_id)
)
SELECT order_id, result AS outcome,
       CASE result WHEN 'failed' THEN 'failed' WHEN 'untouched' THEN processing_status END AS processing_status,
       CASE result WHEN 'failed' THEN attempts + 1 WHEN 'untouched' THEN attempts END AS attempts,
       CASE result WHEN 'failed' THEN 'missing_document' WHEN 'untouched' THEN last_error END AS last_error,
       if(result = 'processed' AND document.outcome <> 'stale', document.status, stored.status) AS stored_status,
       if(result = 'processed' AND document.outcome <> 'stale', document.last_change, stored.last_change)
           AS stored_last_change
FROM settled

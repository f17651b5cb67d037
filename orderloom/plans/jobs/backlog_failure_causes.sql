WITH ${judged_documents},
rejections AS (
    SELECT body ->> 'orderId' AS order_id, count(*) AS rejected,
           last(document_id ORDER BY j.landed_at, document_id) AS last_rejected_id,
           last(verdict ORDER BY j.landed_at, document_id) AS reason
    FROM judged_documents AS j
    JOIN json_objects USING (document_id)
    WHERE verdict <> 'valid'
    GROUP BY 1
),
waiting AS (
    SELECT *, processing_status = 'failed' AS failed_before, attempts + (NOT failed_before)::INTEGER AS used,
           order_id IN (SELECT order_id FROM latest_documents) AS loadable
    FROM order_backlog
)
SELECT order_id, failed_before, used AS attempts,
       if(loadable, 'loadable', coalesce(reason, 'missing_document')) AS cause,
       coalesce(rejected, 0) AS rejected_documents, last_rejected_id, used < 3 AS can_retry
FROM waiting
LEFT JOIN rejections USING (order_id)
WHERE failed_before OR processing_status = 'pending' AND waiting.attempts < 3 AND NOT loadable

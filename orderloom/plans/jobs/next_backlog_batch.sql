SELECT include_failed, row_number() OVER (PARTITION BY include_failed ORDER BY created_at, order_id)::INTEGER AS place,
       order_id, processing_status, attempts, created_at
FROM (SELECT *, unnest([false, true]) AS include_failed FROM order_backlog)
WHERE attempts < 3 AND (processing_status = 'pending' OR (include_failed AND processing_status = 'failed'))
QUALIFY place <= 50

WITH ${listed_headers},
queued AS (
    SELECT order_id, processing_status, attempts, created_at FROM order_backlog
    UNION ALL
    SELECT DISTINCT order_id, 'pending', 0, TIMESTAMP '2020-01-01'
    FROM listed_headers
    ANTI JOIN order_backlog USING (order_id)
    WHERE coalesce(sales_channel, '1') = '1' AND creation_date >= '2019-10-01' AND creation_date < '2020-01-01'
)
SELECT include_failed, order_id,
       row_number() OVER (PARTITION BY include_failed ORDER BY created_at, order_id) AS place,
       processing_status, attempts, created_at
FROM queued, (VALUES (false), (true)) AS lists(include_failed)
WHERE attempts < 3 AND (processing_status = 'pending' OR include_failed AND processing_status = 'failed')

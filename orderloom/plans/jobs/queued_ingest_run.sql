WITH ${judged_documents},
${listed_headers},
listed AS (
    SELECT DISTINCT order_id, order_id IN (SELECT order_id FROM order_backlog) AS was_queued
    FROM listed_headers
    WHERE coalesce(sales_channel, '1') = '1' AND creation_date >= '2019-10-01' AND creation_date < '2020-01-01'
),
backlog AS (
    SELECT order_id, processing_status = 'pending' AND attempts < 3 AS is_due FROM order_backlog
    UNION ALL
    SELECT order_id, true FROM listed WHERE NOT was_queued
),
results AS (
    SELECT order_id, if(sales_channel = '1', 'kept', 'deleted') AS outcome FROM shop_orders
    UNION ALL
    SELECT order_id, if(was_queued, 'already_queued', 'queued') FROM listed
    UNION ALL
    SELECT order_id,
           CASE WHEN NOT is_due THEN 'untouched'
                WHEN order_id IN (SELECT order_id FROM latest_documents) THEN 'processed'
                ELSE 'failed' END
    FROM backlog
),
counted AS (
    SELECT stage, outcome, count(order_id) AS row_count, sum(count(order_id)) OVER (PARTITION BY stage) AS of_stage
    FROM (VALUES ('purge', 'kept'), ('purge', 'deleted'), ('queue', 'already_queued'), ('queue', 'queued'),
                 ('drain', 'processed'), ('drain', 'failed'), ('drain', 'untouched')) AS possible(stage, outcome)
    LEFT JOIN results USING (outcome)
    GROUP BY stage, outcome
)
SELECT stage, outcome, row_count,
       (((20000 * row_count + of_stage) // nullif(2 * of_stage, 0))::INTEGER * 0.01)::DECIMAL(5, 2) AS pct
FROM counted

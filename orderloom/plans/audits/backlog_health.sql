SELECT processing_status, attempts >= 3 AS is_exhausted, string_split(last_error, ' - ')[1] AS error_kind,
       count(*) AS backlog_rows,
       count(o.order_id) AS already_stored,
       count(*) FILTER (o.last_change >= b.last_change) AS already_current,
       min(b.created_at) AS oldest_created_at,
       count(*) FILTER (b.created_at < '2019-12-29') AS older_than_3_days
FROM order_backlog AS b
LEFT JOIN shop_orders AS o ON o.order_id = b.order_id
GROUP BY 1, 2, 3

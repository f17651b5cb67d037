WITH ${listed_headers}
SELECT order_id, order_sequence, status, creation_date, last_change, processing_status, attempts, created_at,
       false AS is_new
FROM order_backlog
UNION ALL
SELECT order_id, order_sequence, status, creation_date, last_change, 'pending', 0, TIMESTAMP '2020-01-01', true
FROM listed_headers ANTI JOIN order_backlog USING (order_id)
WHERE coalesce(sales_channel, '1') = '1' AND creation_date >= '2019-10-01' AND creation_date < '2020-01-01'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY list_page_id, header_pos) = 1

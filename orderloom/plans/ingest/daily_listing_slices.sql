WITH ${listed_headers}
SELECT date_diff('day', TIMESTAMP '2019-06-01 10:00', slice_start)::INTEGER AS slice_no, slice_start,
       count(order_id) AS headers,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS unstored_orders
FROM range(TIMESTAMP '2019-06-01 10:00', TIMESTAMP '2020-01-01 12:00', INTERVAL 24 HOUR) AS slices(slice_start)
LEFT JOIN listed_headers ON creation_date >= slice_start AND creation_date < slice_start + INTERVAL 24 HOUR
GROUP BY slice_start

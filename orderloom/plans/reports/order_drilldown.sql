WITH ${dated_orders}
SELECT order_id, local_date, status, utm_source, customer_id, email,
       concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS customer_name, total_value
FROM report_orders
LEFT JOIN shop_customers USING (customer_id)

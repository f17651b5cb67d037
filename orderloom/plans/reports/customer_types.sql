WITH ${dated_orders}
SELECT customer_type,
       count(DISTINCT customer_id) AS total_customers,
       count(order_id) AS total_orders,
       coalesce(sum(total_value), 0)::BIGINT AS total_revenue,
       coalesce(trunc(sum(total_value) / count(order_id)), 0)::BIGINT AS avg_order_value
FROM (VALUES ('pf', false), ('pj', true)) AS types(customer_type, is_corporate)
LEFT JOIN (SELECT order_id, customer_id, total_value, is_corporate
           FROM report_orders JOIN shop_customers USING (customer_id)) USING (is_corporate)
GROUP BY customer_type

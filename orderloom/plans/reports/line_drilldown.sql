WITH ${dated_orders}
SELECT order_id, unique_item_id, local_date, sku_id, product_id, quantity,
       quantity * coalesce(selling_price, price, 0) AS revenue
FROM report_orders
JOIN order_items USING (order_id)

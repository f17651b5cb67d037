WITH stored AS (
    SELECT 'shop_orders' AS source, order_id FROM shop_orders
    UNION ALL SELECT 'order_items', order_id FROM order_items
    UNION ALL SELECT 'order_payments', order_id FROM order_payments
    UNION ALL SELECT 'order_shipments', order_id FROM order_shipments
    UNION ALL SELECT 'order_promotions', order_id FROM order_promotions
    UNION ALL SELECT 'shop_customers', NULL FROM shop_customers
    UNION ALL SELECT 'products', NULL FROM products
    UNION ALL SELECT 'skus', NULL FROM skus
),
strays AS (SELECT order_id, true AS deleted FROM shop_orders WHERE sales_channel IS DISTINCT FROM '1')
SELECT table_name, count(source) AS rows_before, count(deleted) AS rows_deleted,
       count(source) - count(deleted) AS rows_after,
       if(table_name LIKE '%order%', count(DISTINCT order_id) FILTER (deleted IS NULL), NULL) AS orders_after
FROM unnest(['shop_orders', 'order_items', 'order_payments', 'order_shipments', 'order_promotions',
             'shop_customers', 'products', 'skus']) AS tables(table_name)
LEFT JOIN stored ON source = table_name
LEFT JOIN strays USING (order_id)
GROUP BY table_name

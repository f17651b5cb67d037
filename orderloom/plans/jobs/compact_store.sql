WITH stored AS (
    SELECT 'shop_orders' AS table_name, order_id FROM shop_orders
    UNION ALL SELECT 'order_items', order_id FROM order_items
    UNION ALL SELECT 'order_payments', order_id FROM order_payments
    UNION ALL SELECT 'order_shipments', order_id FROM order_shipments
    UNION ALL SELECT 'order_promotions', order_id FROM order_promotions
)
SELECT table_name, date_trunc('month', creation_date)::DATE AS creation_month, count(*) AS row_count
FROM stored
LEFT JOIN shop_orders USING (order_id)
GROUP BY ALL

WITH children AS (
    SELECT 'items' AS kind, order_id FROM order_items
    UNION ALL SELECT 'payments', order_id FROM order_payments
    UNION ALL SELECT 'shipments', order_id FROM order_shipments
    UNION ALL SELECT 'promotions', order_id FROM order_promotions
),
kinds AS (SELECT unnest(['items', 'payments', 'shipments', 'promotions']) AS kind)
SELECT kind || '_without_order' AS check_name, count(order_id) AS checked_rows,
       count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS findings
FROM kinds LEFT JOIN children USING (kind)
GROUP BY kind
UNION ALL
SELECT 'orders_without_' || kind, (SELECT count(*) FROM shop_orders),
       (SELECT count(*) FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM children WHERE kind = kinds.kind))
FROM kinds
UNION ALL
SELECT 'orders_unknown_customer', count(*),
       count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_customers))
FROM shop_orders
UNION ALL
SELECT 'items_unknown_sku', count(*), count(sku_id) FILTER (sku_id NOT IN (SELECT sku_id FROM skus))
FROM order_items
UNION ALL
SELECT 'items_unknown_product', count(*), count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
FROM order_items
UNION ALL
SELECT 'skus_unknown_product', count(*), count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products))
FROM skus
UNION ALL
SELECT 'customers_repeated_key', count(*), count(*) FILTER (with_email > 1 OR with_profile > 1)
FROM (SELECT count(email) OVER (PARTITION BY email) AS with_email,
             count(profile_id) OVER (PARTITION BY profile_id) AS with_profile
      FROM shop_customers)
UNION ALL
SELECT 'customers_without_orders', count(*),
       count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL))
FROM shop_customers

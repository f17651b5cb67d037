WITH ${dated_orders},
baskets AS (
    SELECT order_id, sku_id, count(*) OVER (PARTITION BY sku_id) AS orders
    FROM (SELECT DISTINCT order_id, sku_id FROM report_orders JOIN order_items USING (order_id))
    WHERE sku_id IS NOT NULL
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets AS a
JOIN baskets AS b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.orders, b.orders
HAVING count(*) >= 3

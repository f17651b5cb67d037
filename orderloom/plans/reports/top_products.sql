WITH ${dated_orders},
sold AS (
    SELECT sku_id, product_id,
           sum(quantity)::BIGINT AS quantity,
           sum(quantity * coalesce(selling_price, price, 0))::BIGINT AS revenue
    FROM report_orders
    JOIN order_items USING (order_id)
    GROUP BY ALL
),
placed AS (
    SELECT 'revenue' AS sort_by, *,
           row_number() OVER (ORDER BY revenue DESC, quantity DESC, sku_id, product_id) AS place
    FROM sold
    UNION ALL
    SELECT 'quantity', *, row_number() OVER (ORDER BY quantity DESC, revenue DESC, sku_id, product_id)
    FROM sold
)
SELECT sort_by, place::INTEGER AS place, placed.sku_id, placed.product_id, sku_name, product_name, quantity, revenue
FROM placed
LEFT JOIN skus ON skus.sku_id = placed.sku_id
LEFT JOIN products ON products.product_id = placed.product_id
WHERE place <= 20

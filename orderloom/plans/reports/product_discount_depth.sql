WITH ${dated_orders},
lines AS (
    SELECT product_id, quantity, coalesce(selling_price, price, 0) AS paid, coalesce(price, paid) AS full_price
    FROM report_orders
    JOIN order_items USING (order_id)
    WHERE product_id IS NOT NULL
),
sold AS (
    SELECT product_id,
           sum(quantity)::BIGINT AS units,
           coalesce(sum(quantity) FILTER (paid < full_price), 0)::BIGINT AS discounted_units,
           sum(quantity * full_price)::BIGINT AS full_revenue,
           sum(quantity * paid)::BIGINT AS revenue
    FROM lines
    GROUP BY product_id
)
SELECT product_id, brand, units, discounted_units, full_revenue, revenue,
       (full_revenue - revenue) / nullif(full_revenue, 0) AS discount_rate,
       sum(revenue) OVER (ORDER BY revenue DESC) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM sold
LEFT JOIN products USING (product_id)

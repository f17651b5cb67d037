WITH compared AS (
    SELECT order_id,
           coalesce(i.amount, 0)::BIGINT AS lines_value,
           coalesce(s.amount, 0)::BIGINT AS freight_value,
           coalesce(p.amount, 0)::BIGINT AS paid_value,
           coalesce(items_value, 0) - lines_value AS items_gap,
           coalesce(shipping_value, 0) - freight_value AS shipping_gap,
           coalesce(total_value, 0) - paid_value AS payment_gap
    FROM shop_orders
    LEFT JOIN (SELECT order_id, sum(price * quantity) AS amount FROM order_items GROUP BY 1) AS i USING (order_id)
    LEFT JOIN (SELECT order_id, sum(shipping_value) AS amount FROM order_shipments GROUP BY 1) AS s USING (order_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS amount FROM order_payments GROUP BY 1) AS p USING (order_id)
)
SELECT * FROM compared WHERE items_gap <> 0 OR shipping_gap <> 0 OR payment_gap <> 0

WITH ${dated_orders},
results AS (
    SELECT coalesce(promotion_name, '(sem promocao)') AS promotion_name, promotion_type,
           count(DISTINCT order_id) AS orders,
           coalesce(sum(total_value), 0)::BIGINT AS revenue,
           coalesce(sum(discount_value), 0)::BIGINT AS discount
    FROM report_orders
    LEFT JOIN order_promotions USING (order_id)
    GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY revenue DESC, promotion_name, promotion_type)::INTEGER AS place, *
FROM results
QUALIFY place <= 200

WITH ${dated_orders}
SELECT coalesce(p.coupon_code, '(sem cupom)') AS coupon_code,
       p.coupon_code IS NULL AS is_missing,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(total_value), 0)::BIGINT AS revenue
FROM report_orders
LEFT JOIN order_promotions AS p USING (order_id)
GROUP BY p.coupon_code

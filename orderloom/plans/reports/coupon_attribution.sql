WITH ${dated_orders},
promoted AS (
    SELECT order_id, coupon_code, count(*) AS uses, sum(discount_value) AS discount FROM order_promotions GROUP BY ALL
),
used AS (SELECT order_id, coupon AS coupon_code FROM report_orders UNION SELECT order_id, coupon_code FROM promoted)
SELECT coupon_code,
       count(*) AS orders,
       coalesce(sum(total_value), 0)::BIGINT AS revenue,
       count(*) FILTER (uses IS NULL) AS header_only_orders,
       coalesce(sum(discount), 0)::BIGINT AS discount,
       count(DISTINCT customer_id) AS customers
FROM used
JOIN report_orders USING (order_id)
LEFT JOIN promoted USING (order_id, coupon_code)
WHERE coupon_code <> ''
GROUP BY coupon_code

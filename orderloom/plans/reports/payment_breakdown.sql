WITH ${dated_orders},
means AS (
    SELECT payment_group, payment_name, count(*) AS payments, coalesce(sum(payment_value), 0)::BIGINT AS revenue
    FROM report_orders
    JOIN order_payments USING (order_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY revenue DESC, payment_group, payment_name)::INTEGER AS place, *
FROM means
QUALIFY place <= 20

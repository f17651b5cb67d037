WITH ${dated_orders},
plans AS (
    SELECT payment_group, installments, payment_status,
           count(*) AS payments, count(DISTINCT order_id) AS orders, coalesce(sum(payment_value), 0)::BIGINT AS amount
    FROM report_orders
    JOIN order_payments USING (order_id)
    GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY payment_group), 0) AS amount_share
FROM plans

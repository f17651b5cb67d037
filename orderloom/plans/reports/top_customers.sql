WITH ${dated_orders},
spending AS (
    SELECT customer_id, count(*) AS orders, coalesce(sum(total_value), 0)::BIGINT AS revenue
    FROM report_orders
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id)::INTEGER AS place, customer_id, email,
       concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS customer_name, orders, revenue
FROM spending
LEFT JOIN shop_customers USING (customer_id)
QUALIFY place <= 20

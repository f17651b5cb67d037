WITH ${dated_orders}
SELECT day::DATE AS as_of,
       count(order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(total_value), 0)::BIGINT AS revenue,
       coalesce(floor(sum(total_value) / count(order_id) + 0.5), 0)::BIGINT AS avg_order_value
FROM generate_series(DATE '2018-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS days(day)
LEFT JOIN main_orders ON local_date BETWEEN day::DATE - 30 AND day::DATE
GROUP BY day

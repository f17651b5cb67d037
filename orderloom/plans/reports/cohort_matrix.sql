WITH ${dated_orders}
SELECT cohort_month, local_month AS order_month, count(DISTINCT customer_id) AS customers
FROM (SELECT *, min(local_month) OVER (PARTITION BY customer_id) AS cohort_month FROM report_orders)
WHERE customer_id IS NOT NULL
GROUP BY ALL

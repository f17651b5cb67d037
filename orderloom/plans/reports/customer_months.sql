WITH ${dated_orders},
active AS (SELECT DISTINCT customer_id, local_month FROM report_orders WHERE customer_id IS NOT NULL)
SELECT customer_id, local_month AS order_month, min(local_month) OVER so_far AS cohort_month,
       lag(local_month) OVER so_far IS NOT DISTINCT FROM local_month - INTERVAL 1 MONTH AS is_retained
FROM active
WINDOW so_far AS (PARTITION BY customer_id ORDER BY local_month)

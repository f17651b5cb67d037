WITH ${dated_orders},
firsts AS (SELECT customer_id, min(local_month) AS first_month FROM main_orders GROUP BY ALL)
SELECT period_start,
       count(DISTINCT customer_id) FILTER (first_month = period_start) AS new_customers,
       count(DISTINCT customer_id) FILTER (first_month < period_start) AS returning_customers
FROM report_months
LEFT JOIN report_orders ON local_month = period_start
LEFT JOIN firsts USING (customer_id)
GROUP BY period_start

WITH ${dated_orders},
presence AS (
    SELECT period_start, bool_or(local_month = period_start) AS now, bool_or(local_month < period_start) AS earlier
    FROM report_months
    LEFT JOIN report_orders
           ON customer_id IS NOT NULL AND local_month BETWEEN period_start - INTERVAL 1 MONTH AND period_start
    GROUP BY period_start, customer_id
)
SELECT period_start,
       count(*) FILTER (now) AS customers,
       count(*) FILTER (earlier) AS previous_customers,
       count(*) FILTER (now AND earlier) AS retained_customers
FROM presence
GROUP BY period_start

WITH ${dated_orders},
levelled AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS stage_no,
           CASE status WHEN 'delivered' THEN 5 WHEN 'invoiced' THEN 4 WHEN 'handling' THEN 3
                       WHEN 'payment-approved' THEN 2 WHEN 'ready-for-handling' THEN 2 ELSE 1 END AS level
    FROM report_orders
),
stages AS (
    SELECT local_month AS order_month, stage_no,
           ['placed', 'paid', 'handling', 'invoiced', 'delivered'][stage_no] AS stage,
           count(*) FILTER (level >= stage_no) AS orders,
           coalesce(sum(total_value) FILTER (level >= stage_no), 0)::BIGINT AS revenue
    FROM levelled
    GROUP BY local_month, stage_no
)
SELECT *, orders / nullif(lag(orders) OVER (PARTITION BY order_month ORDER BY stage_no), 0) AS step_rate
FROM stages

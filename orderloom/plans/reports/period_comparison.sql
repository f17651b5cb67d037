WITH ${dated_orders},
monthly AS (SELECT local_month, count(*) AS orders, sum(total_value) AS revenue FROM main_orders GROUP BY ALL),
compared AS (
    SELECT month::DATE AS period_start,
           coalesce(this.orders, 0) AS orders,
           coalesce(this.revenue, 0)::BIGINT AS revenue,
           coalesce(month_before.revenue, 0)::BIGINT AS previous_month_revenue,
           coalesce(year_before.revenue, 0)::BIGINT AS previous_year_revenue
    FROM generate_series(DATE '2018-01-01', DATE '2019-12-01', INTERVAL 1 MONTH) AS months(month)
    LEFT JOIN monthly AS this ON this.local_month = month
    LEFT JOIN monthly AS month_before ON month_before.local_month = month - INTERVAL 1 MONTH
    LEFT JOIN monthly AS year_before ON year_before.local_month = month - INTERVAL 1 YEAR
)
SELECT *,
       (revenue - previous_month_revenue) / nullif(previous_month_revenue, 0) AS mom_growth,
       (revenue - previous_year_revenue) / nullif(previous_year_revenue, 0) AS yoy_growth
FROM compared

WITH ${dated_orders}
SELECT grain,
       strftime(date_trunc(grain, local_date), '%Y-%m-%d') AS period,
       count(*) AS orders,
       coalesce(sum(total_value), 0)::BIGINT AS revenue
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM report_orders)
GROUP BY ALL

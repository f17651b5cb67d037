WITH ${dated_orders}
SELECT CASE WHEN utm_source = 'buscador' THEN 'buscador' ELSE 'Direto' END AS requested_source,
       strftime(date_trunc('week', local_date), '%Y-%m-%d') AS period,
       count(*) AS orders,
       coalesce(sum(total_value), 0)::BIGINT AS revenue
FROM report_orders
WHERE status IN ('invoiced', 'delivered') AND coalesce(utm_source, '') IN ('buscador', '', '(none)')
GROUP BY ALL

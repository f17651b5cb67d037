WITH ${dated_orders},
promises AS (
    SELECT carrier, shipping_sla, s.shipping_value,
           timezone('America/Sao_Paulo', timezone('UTC', shipping_estimate_date))::DATE - local_date AS days
    FROM report_orders
    JOIN order_shipments AS s USING (order_id)
),
services AS (
    SELECT carrier, shipping_sla, count(*) AS shipments, count(*) FILTER (days >= 0) AS timed_shipments,
           list(days ORDER BY days) FILTER (days >= 0) AS sorted, avg(shipping_value) AS avg_freight
    FROM promises
    GROUP BY ALL
)
SELECT carrier, shipping_sla, shipments, timed_shipments,
       sorted[(timed_shipments + 1) // 2]::INTEGER AS median_days,
       sorted[(9 * timed_shipments + 9) // 10]::INTEGER AS p90_days,
       list_avg(sorted) AS avg_days,
       avg_freight
FROM services

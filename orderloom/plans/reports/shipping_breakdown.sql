WITH ${dated_orders},
services AS (
    SELECT carrier, delivery_channel, shipping_sla,
           count(*) AS shipments,
           coalesce(sum(total_value), 0)::BIGINT AS revenue,
           coalesce(sum(s.shipping_value), 0)::BIGINT AS shipping_value
    FROM report_orders
    JOIN order_shipments AS s USING (order_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY shipments DESC, carrier, delivery_channel, shipping_sla)::INTEGER AS place, *
FROM services
QUALIFY place <= 20

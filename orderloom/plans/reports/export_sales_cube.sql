WITH ${dated_orders}
SELECT local_date,
       coalesce(nullif(sales_channel, ''), '(none)') AS sales_channel,
       coalesce(nullif(status, ''), '(none)') AS status,
       coalesce(nullif(utm_source, ''), '(none)') AS utm_source,
       count(*) AS orders,
       coalesce(sum(total_value), 0)::BIGINT AS revenue,
       coalesce(sum(shipping_value), 0)::BIGINT AS shipping_value,
       coalesce(sum(discounts_value), 0)::BIGINT AS discounts_value
FROM dated_orders
GROUP BY 1, 2, 3, 4

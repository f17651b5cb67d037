WITH ${dated_orders},
requests(request, first_date, last_date, completed_only) AS (
    VALUES ('range', DATE '2018-03-15', DATE '2019-11-20', false),
           ('completed', DATE '2018-03-15', DATE '2019-11-20', true),
           ('default', DATE '2019-12-01', DATE '2019-12-31', false),
           ('reversed', DATE '2019-11-20', DATE '2018-03-15', false)
)
SELECT request,
       count(order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(total_value), 0)::BIGINT AS total_revenue,
       coalesce(floor(sum(total_value) / count(order_id) + 0.5), 0)::BIGINT AS avg_order_value,
       coalesce(sum(items_value), 0)::BIGINT AS items_value,
       coalesce(sum(shipping_value), 0)::BIGINT AS shipping_value,
       coalesce(sum(discounts_value), 0)::BIGINT AS discounts_value,
       coalesce(sum(tax_value), 0)::BIGINT AS tax_value
FROM requests
LEFT JOIN main_orders
       ON local_date BETWEEN first_date AND last_date
      AND (NOT completed_only OR status IN ('invoiced', 'delivered'))
GROUP BY request

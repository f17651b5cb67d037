WITH ${dated_orders}
SELECT (3 - grouping(sales_channel) - grouping(affiliate_id) - grouping(device))::INTEGER AS depth,
       sales_channel, affiliate_id, device,
       count(*) AS orders,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (status = 'canceled') AS canceled_orders,
       coalesce(sum(total_value), 0)::BIGINT AS revenue
FROM dated_orders
WHERE local_date BETWEEN '2018-03-15' AND '2019-11-20'
GROUP BY ROLLUP (sales_channel, affiliate_id, device)
HAVING count(*) > 0

WITH ${dated_orders},
spending AS (
    SELECT customer_id, (DATE '2019-11-20' - max(local_date))::INTEGER AS recency_days,
           count(*) AS orders, coalesce(sum(total_value), 0)::BIGINT AS revenue
    FROM report_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM spending

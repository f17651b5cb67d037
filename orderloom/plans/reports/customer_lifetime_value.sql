WITH ${dated_orders},
spaced AS (
    SELECT *, local_date - lag(local_date) OVER (PARTITION BY customer_id ORDER BY local_date) AS gap
    FROM main_orders
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, min(local_date) AS first_date, max(local_date) AS last_date, count(*) AS orders,
       coalesce(sum(total_value), 0)::BIGINT AS revenue,
       coalesce(sum(total_value) FILTER (status IN ('invoiced', 'delivered')), 0)::BIGINT AS completed_revenue,
       max(nullif(gap, 0))::INTEGER AS longest_gap_days,
       (DATE '2019-12-31' - max(local_date))::INTEGER AS days_since_last,
       rank() OVER (ORDER BY coalesce(sum(total_value), 0) DESC) AS revenue_rank
FROM spaced
GROUP BY customer_id

WITH ${dated_orders},
first_orders AS (
    SELECT *, lead(creation_date) OVER by_time AS second_at,
           sum(total_value) OVER (PARTITION BY customer_id) AS lifetime
    FROM main_orders
    WHERE customer_id IS NOT NULL
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY creation_date, order_id)
    QUALIFY row_number() OVER by_time = 1
)
SELECT CASE WHEN coalesce(utm_source, '') IN ('', '(none)') THEN 'Direto' ELSE utm_source END AS acquisition_source,
       count(*) AS customers,
       count(second_at) AS repeat_customers,
       count(*) FILTER (second_at <= creation_date + INTERVAL 2160 HOUR) AS repeat_within_90_days,
       coalesce(sum(total_value), 0)::BIGINT AS first_order_revenue,
       coalesce(sum(lifetime), 0)::BIGINT AS lifetime_revenue
FROM first_orders
GROUP BY 1

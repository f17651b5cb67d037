WITH ${dated_orders},
bought AS (
    SELECT *, min(local_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM main_orders
    WHERE customer_id IS NOT NULL AND local_month <= '2019-12-01'
),
ages AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2020-01-01')))::INTEGER AS age_months
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL)
),
cells AS (
    SELECT ages.cohort_month, age_months, cohort_size,
           count(DISTINCT customer_id) AS active_customers, coalesce(sum(total_value), 0)::BIGINT AS revenue
    FROM ages
    LEFT JOIN bought
           ON bought.cohort_month = ages.cohort_month
          AND date_diff('month', bought.cohort_month, local_month) = age_months
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER so_far::BIGINT AS cumulative_revenue,
       sum(revenue) OVER so_far / cohort_size AS value_per_customer
FROM cells
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY age_months)

WITH ${dated_orders}
SELECT count(*) FILTER (first_date BETWEEN '2019-01-15' AND '2019-11-20') AS new_customers,
       count(*) FILTER (first_date < '2019-01-15') AS returning_customers
FROM (SELECT arg_min(local_date, creation_date) AS first_date
      FROM main_orders
      WHERE customer_id IS NOT NULL
      GROUP BY customer_id)

-- Orders with their date and month in the shop's zone: all, the main channel's, and the report period's.
dated_orders AS (
    SELECT *,
           timezone('America/Sao_Paulo', timezone('UTC', creation_date))::DATE AS local_date,
           date_trunc('month', local_date)::DATE AS local_month
    FROM shop_orders
    WHERE creation_date IS NOT NULL
),
main_orders AS (SELECT * FROM dated_orders WHERE sales_channel = '1'),
report_orders AS (SELECT * FROM main_orders WHERE local_date BETWEEN '2018-03-15' AND '2019-11-20'),
report_months AS (
    SELECT month::DATE AS period_start
    FROM generate_series(DATE '2018-03-01', DATE '2019-11-01', INTERVAL 1 MONTH) AS months(month)
)

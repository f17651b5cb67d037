WITH ${dated_orders},
campaigns AS (
    SELECT utm_source AS source, utm_medium AS medium, utm_campaign AS campaign,
           count(*) AS orders, coalesce(sum(total_value), 0)::BIGINT AS revenue
    FROM report_orders
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY revenue DESC, source, medium, campaign)::INTEGER AS place,
       coalesce(source, '(none)') AS utm_source,
       coalesce(medium, '(none)') AS utm_medium,
       coalesce(campaign, '(none)') AS utm_campaign,
       orders, revenue
FROM campaigns
QUALIFY place <= 200

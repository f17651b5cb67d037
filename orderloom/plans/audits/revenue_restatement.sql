WITH ${applied_documents},
${document_amounts},
versions AS (
    SELECT false AS is_after, creation_date, sales_channel, total_value FROM shop_orders
    UNION ALL
    SELECT true, creation_date, sales_channel, total_value FROM shop_orders ANTI JOIN applied_documents USING (order_id)
    UNION ALL
    SELECT true, creation_date, doc ->> 'salesChannel', total_value
    FROM applied_documents JOIN document_amounts USING (order_id)
)
SELECT date_trunc('month', timezone('America/Sao_Paulo', timezone('UTC', creation_date)))::DATE AS order_month,
       count(*) FILTER (NOT is_after) AS orders_before,
       coalesce(sum(total_value) FILTER (NOT is_after), 0)::BIGINT AS revenue_before,
       count(*) FILTER (is_after) AS orders_after,
       coalesce(sum(total_value) FILTER (is_after), 0)::BIGINT AS revenue_after
FROM versions
WHERE sales_channel = '1' AND creation_date IS NOT NULL
GROUP BY 1

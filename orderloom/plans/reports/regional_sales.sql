WITH ${judged_documents},
${document_amounts}
SELECT nullif(upper(trim(shipping_address ->> 'state', ' ')), '') AS state,
       nullif(trim(shipping_address ->> 'city', ' '), '') AS city,
       count(*) AS orders,
       coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(line_revenue), 0)::BIGINT AS line_revenue,
       coalesce(sum(list_sum([(s ->> 'shippingPrice')::BIGINT FOR s IN shipments])), 0)::BIGINT AS freight
FROM latest_documents
JOIN document_amounts USING (order_id)
WHERE (doc ->> 'salesChannel') = '1'
GROUP BY ALL

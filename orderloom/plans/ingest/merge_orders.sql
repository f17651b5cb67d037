WITH ${applied_buyers}
SELECT order_id, d.outcome AS action, d.status, d.last_change,
       nullif(doc ->> '$.marketingData.utmSource', '') AS utm_source,
       coalesce(b.customer_id, o.customer_id) AS customer_id,
       if(shipping_address IS NULL, o.shipping_address_id, order_id || ':shipping') AS shipping_address_id,
       if(billing_address IS NULL, o.billing_address_id, order_id || ':billing') AS billing_address_id,
       coalesce(o.created_at, TIMESTAMP '2020-01-01') AS created_at,
       TIMESTAMP '2020-01-01' AS updated_at
FROM applied_documents AS d
LEFT JOIN applied_buyers AS b USING (order_id)
LEFT JOIN shop_orders AS o USING (order_id)
UNION ALL
SELECT order_id, 'kept', status, last_change, utm_source, customer_id, shipping_address_id, billing_address_id,
       created_at, updated_at
FROM shop_orders ANTI JOIN applied_documents USING (order_id)

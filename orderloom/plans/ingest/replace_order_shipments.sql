WITH ${applied_documents}
SELECT order_id,
       true AS reloaded,
       if(shipping_address IS NULL, NULL, order_id || ':shipping') AS address_id,
       nullif(entry ->> 'deliveryChannel', '') AS delivery_channel,
       nullif(entry ->> '$.slas[0].name', '') AS shipping_sla,
       nullif(entry ->> 'carrier', '') AS carrier,
       nullif(entry ->> 'shippingEstimate', '') AS shipping_estimate,
       promised.instant AS shipping_estimate_date,
       (entry ->> 'shippingPrice')::BIGINT AS shipping_value,
       nullif(entry ->> 'pickupPointId', '') AS pickup_point_id,
       status IS NOT DISTINCT FROM 'delivered' AS is_delivered
FROM (SELECT order_id, status, shipping_address, unnest(shipments) AS entry FROM applied_documents)
LEFT JOIN document_instants AS promised ON promised.text = (entry ->> 'shippingEstimateDate')
UNION ALL
SELECT order_id, false, address_id, delivery_channel, shipping_sla, carrier, shipping_estimate,
       shipping_estimate_date, shipping_value, pickup_point_id, is_delivered
FROM order_shipments ANTI JOIN applied_documents USING (order_id)

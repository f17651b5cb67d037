WITH ${applied_documents}
SELECT order_id,
       coalesce(nullif(item ->> 'uniqueId', ''), nullif(item ->> 'id', ''), order_id || '-' || pos) AS unique_item_id,
       true AS reloaded,
       nullif(item ->> 'productId', '') AS product_id,
       nullif(item ->> 'skuId', '') AS sku_id,
       coalesce((item ->> 'quantity')::INTEGER, 0) AS quantity,
       (item ->> 'price')::BIGINT AS price,
       (item ->> 'sellingPrice')::BIGINT AS selling_price,
       coalesce(selling_price, price) AS total_price,
       nullif(list_sum((item ->> '$.priceTags[*].value')::BIGINT[]), 0)::BIGINT AS total_discount,
       nullif((item ->> 'unitMultiplier')::DOUBLE, 0) AS unit_multiplier,
       coalesce((item ->> 'isGift')::BOOLEAN, false) AS is_gift
FROM applied_lines
UNION ALL
SELECT order_id, unique_item_id, false, product_id, sku_id, quantity, price, selling_price, total_price,
       total_discount, unit_multiplier, is_gift
FROM order_items ANTI JOIN applied_documents USING (order_id)

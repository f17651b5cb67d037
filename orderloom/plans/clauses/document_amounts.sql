-- The amounts and line sums of each order's newest document.
document_amounts AS (
    SELECT order_id,
           coalesce(doc ->> 'itemsValue', [t.value FOR t IN totals IF t.id = 'Items'][-1])::BIGINT AS items_value,
           coalesce(doc ->> 'shippingValue', [t.value FOR t IN totals IF t.id = 'Shipping'][-1])::BIGINT
               AS shipping_value,
           coalesce(doc ->> 'discountsValue', [t.value FOR t IN totals IF t.id = 'Discounts'][-1])::BIGINT
               AS discounts_value,
           coalesce(doc ->> 'taxValue', [t.value FOR t IN totals IF t.id = 'Tax'][-1])::BIGINT AS tax_value,
           coalesce(
               (doc ->> 'totalValue')::BIGINT,
               (doc ->> 'value')::BIGINT,
               list_sum([items_value, shipping_value, -discounts_value, tax_value])::BIGINT
           ) AS total_value,
           (doc ->> 'roundingValue')::BIGINT AS rounding_value,
           list_sum([(i ->> 'quantity')::BIGINT FOR i IN items]) AS units,
           list_sum([(i ->> 'quantity')::BIGINT * coalesce(i ->> 'sellingPrice', i ->> 'price')::BIGINT
                     FOR i IN items]) AS line_revenue
    FROM (SELECT *,
                 [{'id': t ->> 'id', 'value': t ->> 'value'}
                  FOR t IN json_extract(doc, '$.totals[*]') IF (t ->> 'value') IS NOT NULL] AS totals
          FROM latest_documents)
)

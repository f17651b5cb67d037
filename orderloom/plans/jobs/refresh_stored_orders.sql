WITH ${applied_documents},
promoted AS (
    SELECT order_id, count(*) AS promotions, sum(discount_value) AS discount FROM order_promotions GROUP BY ALL
)
SELECT order_id, outcome, status, nullif(doc ->> '$.marketingData.coupon', '') AS coupon,
       len(benefits) AS promotion_rows,
       coalesce(list_sum([(b ->> 'discount')::BIGINT FOR b IN benefits]), 0)::BIGINT AS promotion_discount
FROM applied_documents
WHERE outcome = 'updated'
UNION ALL
SELECT order_id, coalesce(outcome, 'missing_document'), o.status, coupon, coalesce(promotions, 0),
       coalesce(discount, 0)::BIGINT
FROM shop_orders AS o
LEFT JOIN decided_documents USING (order_id)
LEFT JOIN promoted USING (order_id)
WHERE outcome IS DISTINCT FROM 'updated'

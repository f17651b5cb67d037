WITH ${judged_documents},
fields AS (
    SELECT landed_at, field.key AS field_name, arg_max(field.type, field.id) AS type
    FROM json_objects, json_each(body) AS field
    GROUP BY document_id, landed_at, field.key
)
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS documents,
       min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       field_name IN (
           'orderId', 'sequence', 'marketplaceOrderId', 'status', 'statusDescription', 'creationDate', 'lastChange',
           'totalValue', 'value', 'itemsValue', 'shippingValue', 'discountsValue', 'taxValue', 'roundingValue',
           'salesChannel', 'seller', 'affiliateId', 'affiliateName', 'origin', 'source', 'device', 'userAgent',
           'currencyCode', 'totals', 'marketingData', 'clientProfileData', 'items', 'shippingData', 'paymentData',
           'ratesAndBenefitsData') AS is_declared
FROM fields
GROUP BY 1, 2

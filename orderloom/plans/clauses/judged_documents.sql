-- Every document with its verdict, times and list lengths, and each order's newest valid document.
json_objects AS MATERIALIZED (
    SELECT document_id, landed_at, body
    FROM order_documents
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
typed_paths(kind, pattern) AS (
    VALUES
        ('long', '(total|items|shipping|discounts|tax|rounding)Value|value|totals#\.value'),
        ('long', 'items#\.(price|listPrice|sellingPrice|manualPrice|tax|priceTags#\.value)'),
        ('long', 'shippingData\.logisticsInfo#\.shippingPrice|PAYMENT\.value'),
        ('long', 'ratesAndBenefitsData\.benefits#\.discount'),
        ('int', 'items#\.quantity|PAYMENT\.installments'),
        ('number', 'items#\.unitMultiplier|ADDRESS\.geoCoordinates#'),
        ('BOOLEAN', 'items#\.isGift|clientProfileData\.isCorporate'),
        ('BOOLEAN', 'ratesAndBenefitsData\.benefits#\.isCumulative'),
        ('ARRAY', 'totals|items|items#\.priceTags|shippingData\.logisticsInfo(#\.slas)?'),
        ('ARRAY', 'paymentData\.transactions(#\.payments)?|ADDRESS\.geoCoordinates'),
        ('ARRAY', 'ratesAndBenefitsData\.(benefits|rateAndBenefitsIdentifiers)'),
        ('OBJECT', '(marketing|clientProfile|shipping|payment|ratesAndBenefits)Data|ADDRESS|PAYMENT'),
        ('OBJECT', 'totals#|items#(\.priceTags#)?|shippingData\.logisticsInfo#(\.slas#)?'),
        ('OBJECT', 'paymentData\.transactions#|ratesAndBenefitsData\.benefits#'),
        ('OBJECT', 'ratesAndBenefitsData\.rateAndBenefitsIdentifiers#(\.matchedParameters)?')
),
json_nodes AS MATERIALIZED (
    SELECT document_id, node.type, node.atom::VARCHAR AS atom,
           regexp_replace(node.fullkey[3:], '\[\d+\]', '#', 'g')
               .replace('paymentData.transactions#.payments#', 'PAYMENT')
               .replace('PAYMENT.billingAddress', 'ADDRESS')
               .replace('shippingData.address', 'ADDRESS') AS path
    FROM json_objects, json_tree(body) AS node
    WHERE node.type <> 'NULL'
),
mistyped AS (
    SELECT document_id
    FROM (SELECT DISTINCT path FROM json_nodes)
    JOIN typed_paths ON regexp_full_match(path, pattern)
    JOIN json_nodes USING (path)
    WHERE NOT CASE kind
        WHEN 'long' THEN type LIKE '%BIGINT' AND try_cast(atom AS BIGINT) IS NOT NULL
        WHEN 'int' THEN type LIKE '%BIGINT' AND try_cast(atom AS INTEGER) IS NOT NULL
        WHEN 'number' THEN type LIKE '%BIGINT' OR type = 'DOUBLE'
        ELSE type = kind END
),
well_formed AS MATERIALIZED (
    SELECT document_id, body::JSON AS doc FROM json_objects ANTI JOIN mistyped USING (document_id)
),
document_times AS (
    SELECT DISTINCT unnest([doc ->> 'creationDate', doc ->> 'lastChange', doc ->> '$.clientProfileData.birthDate']
                           || (doc ->> '$.shippingData.logisticsInfo[*].shippingEstimateDate')) AS text
    FROM well_formed
),
document_instants AS (SELECT text, ${instant_of_text} AS instant FROM document_times),
judged_documents AS MATERIALIZED (
    SELECT document_id, landed_at, doc,
           nullif(doc ->> 'orderId', '') AS order_id,
           nullif(doc ->> 'status', '') AS status,
           created.instant AS creation_date,
           changed.instant AS last_change,
           doc -> '$.items[*]' AS items,
           doc -> '$.paymentData.transactions[*].payments[*]' AS payments,
           doc -> '$.shippingData.logisticsInfo[*]' AS shipments,
           doc -> '$.ratesAndBenefitsData.benefits[*]' AS benefits,
           (doc ->> '$.clientProfileData')::JSON AS buyer,
           (doc ->> '$.shippingData.address')::JSON AS shipping_address,
           (doc ->> '$.paymentData.transactions[0].payments[0].billingAddress')::JSON AS billing_address,
           [coalesce(nullif(item ->> 'uniqueId', ''), nullif(item ->> 'id', '')) FOR item IN items] AS line_keys,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN order_id IS NULL THEN 'missing_order_id'
                WHEN list_unique(line_keys) < list_count(line_keys) THEN 'duplicate_item'
                ELSE 'valid' END AS verdict
    FROM order_documents
    LEFT JOIN well_formed USING (document_id)
    LEFT JOIN document_instants AS created ON created.text = (doc ->> 'creationDate')
    LEFT JOIN document_instants AS changed ON changed.text = (doc ->> 'lastChange')
),
latest_documents AS MATERIALIZED (
    SELECT *
    FROM judged_documents
    WHERE verdict = 'valid'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_change DESC NULLS LAST, document_id DESC) = 1
)

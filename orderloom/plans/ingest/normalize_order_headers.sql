WITH ${judged_documents}
SELECT order_id,
       nullif(doc ->> 'sequence', '') AS order_sequence,
       nullif(doc ->> 'marketplaceOrderId', '') AS marketplace_order_id,
       status,
       nullif(doc ->> 'statusDescription', '') AS status_description,
       coalesce(status IN ('invoiced', 'delivered'), false) AS is_completed,
       creation_date,
       last_change,
       nullif(doc ->> 'salesChannel', '') AS sales_channel,
       nullif(doc ->> 'seller', '') AS seller,
       nullif(doc ->> 'affiliateId', '') AS affiliate_id,
       nullif(doc ->> 'affiliateName', '') AS affiliate_name,
       nullif(doc ->> 'origin', '') AS origin,
       nullif(doc ->> 'source', '') AS order_source,
       nullif(doc ->> 'device', '') AS device,
       nullif(doc ->> 'userAgent', '') AS user_agent,
       nullif(doc ->> '$.marketingData.utmSource', '') AS utm_source,
       nullif(doc ->> '$.marketingData.utmMedium', '') AS utm_medium,
       nullif(doc ->> '$.marketingData.utmCampaign', '') AS utm_campaign,
       nullif(doc ->> '$.marketingData.utmTerm', '') AS utm_term,
       nullif(doc ->> '$.marketingData.utmContent', '') AS utm_content,
       nullif(doc ->> '$.marketingData.utmiCp', '') AS utmi_cp,
       nullif(doc ->> '$.marketingData.utmiPart', '') AS utmi_part,
       nullif(doc ->> '$.marketingData.coupon', '') AS coupon,
       nullif(doc ->> 'currencyCode', '') AS currency
FROM latest_documents

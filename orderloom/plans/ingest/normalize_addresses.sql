WITH ${judged_documents},
addresses AS (
    SELECT order_id, 'shipping' AS address_type, shipping_address AS address FROM latest_documents
    UNION ALL
    SELECT order_id, 'billing', billing_address FROM latest_documents
)
SELECT order_id, address_type,
       nullif(address ->> 'street', '') AS street,
       nullif(address ->> 'number', '') AS street_number,
       nullif(address ->> 'complement', '') AS complement,
       nullif(address ->> 'neighborhood', '') AS neighborhood,
       nullif(address ->> 'city', '') AS city,
       nullif(address ->> 'state', '') AS state,
       nullif(address ->> 'postalCode', '') AS postal_code,
       nullif(address ->> 'country', '') AS country,
       if(has_point, address ->> '$.geoCoordinates[1]', NULL)::DOUBLE AS geo_lat,
       if(has_point, address ->> '$.geoCoordinates[0]', NULL)::DOUBLE AS geo_lng
FROM (SELECT *, json_array_length(address, '$.geoCoordinates') = 2 AS has_point FROM addresses)
WHERE address IS NOT NULL

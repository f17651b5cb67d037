WITH ${applied_documents},
applied_benefits AS (
    SELECT order_id, unnest(benefits) AS benefit,
           (doc ->> '$.ratesAndBenefitsData.rateAndBenefitsIdentifiers[*].matchedParameters."couponCode@Marketing"')
               || [doc ->> '$.marketingData.coupon'] AS order_codes
    FROM applied_documents
)
SELECT order_id,
       true AS reloaded,
       nullif(benefit ->> 'id', '') AS promotion_id,
       nullif(benefit ->> 'name', '') AS promotion_name,
       nullif(benefit ->> 'type', '') AS promotion_type,
       (benefit ->> 'discount')::BIGINT AS discount_value,
       (benefit ->> 'isCumulative')::BOOLEAN AS is_cumulative,
       coalesce(nullif(benefit ->> 'couponCode', ''), [code FOR code IN order_codes IF code <> ''][1]) AS coupon_code
FROM applied_benefits
UNION ALL
SELECT order_id, false, promotion_id, promotion_name, promotion_type, discount_value, is_cumulative, coupon_code
FROM order_promotions ANTI JOIN applied_documents USING (order_id)

WITH ${applied_buyers}
SELECT customer_id,
       if(c.created_at IS NULL, 'inserted', 'updated') AS action,
       if(c.created_at IS NULL, b.profile_id, c.profile_id) AS profile_id,
       nullif(buyer ->> 'firstName', '') AS first_name,
       nullif(buyer ->> 'lastName', '') AS last_name,
       nullif(buyer ->> 'phone', '') AS phone,
       nullif(buyer ->> 'document', '') AS tax_document,
       born.instant AS birth_date,
       coalesce((buyer ->> 'isCorporate')::BOOLEAN, false) AS is_corporate
FROM applied_buyers AS b
LEFT JOIN shop_customers AS c USING (customer_id)
LEFT JOIN document_instants AS born ON born.text = (buyer ->> 'birthDate')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_change DESC NULLS LAST, document_id DESC) = 1
UNION ALL
SELECT customer_id, 'kept', profile_id, first_name, last_name, phone, tax_document, birth_date, is_corporate
FROM shop_customers ANTI JOIN applied_buyers USING (customer_id)

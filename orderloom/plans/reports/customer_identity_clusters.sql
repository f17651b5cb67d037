WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest(['email', 'phone', 'document']) AS kind,
           unnest([CASE WHEN lower(email) LIKE '%-%.mask.example' THEN regexp_extract(lower(email), '(?s)(.*)-', 1)
                        ELSE lower(email) END,
                   regexp_replace(phone, '\D', '', 'g'),
                   regexp_replace(tax_document, '\D', '', 'g')]) AS contact
    FROM shop_customers
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM contacts AS a
    JOIN contacts AS b USING (kind, contact)
    WHERE trim(contact, '0') <> ''
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id

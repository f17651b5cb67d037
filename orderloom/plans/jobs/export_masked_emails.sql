SELECT customer_id, email AS masked_email,
       CASE WHEN address LIKE '_%@%_' AND NOT regexp_matches(address, '\s')
             AND length(email) > length(address || '-.mask.example') THEN address END AS candidate_email,
       count(*) OVER () AS total
FROM (SELECT *, split_part(email, '-', 1) AS address FROM shop_customers)
WHERE ends_with(email, '.mask.example')

SELECT row_number() OVER (ORDER BY updated_at DESC, customer_id)::INTEGER AS place,
       customer_id, profile_id, email, updated_at, count(*) OVER () AS candidates
FROM shop_customers
WHERE profile_id IS NOT NULL AND ends_with(email, '.mask.example')
QUALIFY place <= 100

${applied_documents},
-- The customer to whom the buyer of each applied document belongs.
applied_buyers AS (
    SELECT d.order_id, d.last_change, d.document_id, d.buyer, d.profile_id,
           CASE WHEN d.profile_id IS NOT NULL THEN coalesce(by_profile.customer_id, 'p:' || d.profile_id)
                WHEN d.email IS NOT NULL THEN coalesce(by_email.customer_id, 'e:' || d.email)
                ELSE 'a:' || d.order_id END AS customer_id
    FROM (SELECT *, nullif(buyer ->> 'userProfileId', '') AS profile_id, nullif(buyer ->> 'email', '') AS email
          FROM applied_documents
          WHERE buyer IS NOT NULL) AS d
    LEFT JOIN shop_customers AS by_profile ON by_profile.profile_id = d.profile_id
    LEFT JOIN shop_customers AS by_email ON by_email.email = d.email
)

WITH ${profile_hits},
looked_up AS (
    SELECT customer_id, updated_at, c.email AS old_email, coalesce(by_user_id.email, by_record_id.email) AS found,
           coalesce(lower(found) = lower(c.email), true) AS skipped
    FROM shop_customers AS c
    LEFT JOIN by_user_id USING (profile_id)
    LEFT JOIN by_record_id USING (profile_id)
    WHERE profile_id IS NOT NULL AND ends_with(c.email, '.mask.example')
),
decided AS (
    SELECT *,
           CASE WHEN skipped THEN 'skipped'
                WHEN found IN (SELECT email FROM shop_customers) THEN 'failed'
                WHEN row_number() OVER (PARTITION BY found, skipped ORDER BY updated_at DESC, customer_id) > 1
                THEN 'failed'
                ELSE 'updated' END AS outcome
    FROM looked_up
)
SELECT customer_id, outcome, old_email, if(outcome = 'updated', found, old_email) AS email
FROM decided

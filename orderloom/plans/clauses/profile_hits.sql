-- The email of the first profile under each user id and under each record id.
by_user_id AS (
    SELECT user_id AS profile_id, nullif(first(email ORDER BY record_id NULLS LAST, email NULLS LAST), '') AS email
    FROM customer_profiles
    WHERE user_id <> ''
    GROUP BY user_id
),
by_record_id AS (
    SELECT record_id AS profile_id, nullif(min(email), '') AS email
    FROM customer_profiles
    WHERE record_id <> ''
    GROUP BY record_id
)

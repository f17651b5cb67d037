WITH moments AS (
    SELECT user_id, ts, bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'purchase') AS purchased,
           coalesce(ts >= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS starts
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts
),
shop_visits AS (
    SELECT user_id, min(ts) AS started_at, min(ts) FILTER (viewed) AS first_view,
           max(ts) FILTER (purchased) AS last_purchase
    FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM moments)
    GROUP BY user_id, visit_no
)
SELECT timezone('America/Sao_Paulo', timezone('UTC', started_at))::DATE AS local_date,
       count(*) AS visits, count(DISTINCT user_id) AS visitors,
       count(first_view) AS viewing_visits, count(last_purchase) AS purchasing_visits,
       count(*) FILTER (last_purchase > first_view) AS view_to_purchase_visits,
       count(last_purchase) / count(*) AS conversion_rate
FROM shop_visits
GROUP BY 1

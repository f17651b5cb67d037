WITH ${judged_documents},
${listed_headers},
listings AS (
    SELECT DISTINCT list_page_id, order_id, landed_at AS listed_at
    FROM listed_headers
    WHERE creation_date >= landed_at - INTERVAL 720 HOUR
)
SELECT list_page_id, l.order_id, listed_at, count(document_id) AS documents,
       (epoch_us(min(d.landed_at)) - epoch_us(listed_at)) // 1_000_000 AS lag_seconds
FROM listings AS l
LEFT JOIN judged_documents AS d
       ON d.order_id = l.order_id AND d.landed_at BETWEEN listed_at AND listed_at + INTERVAL 24 HOUR
GROUP BY list_page_id, l.order_id, listed_at

WITH ${judged_documents},
versions AS (
    SELECT order_id, last_change, first(status ORDER BY document_id DESC) AS status
    FROM judged_documents
    WHERE verdict = 'valid' AND last_change IS NOT NULL
    GROUP BY order_id, last_change
),
runs AS (
    SELECT order_id, status, min(last_change) AS valid_from, count(*) AS versions
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY order_id ORDER BY last_change)
                 - row_number() OVER (PARTITION BY order_id, status ORDER BY last_change) AS island
          FROM versions)
    GROUP BY order_id, status, island
)
SELECT order_id, row_number() OVER in_order::INTEGER AS step_no, status, valid_from,
       lead(valid_from) OVER in_order AS valid_to, versions
FROM runs
WINDOW in_order AS (PARTITION BY order_id ORDER BY valid_from)

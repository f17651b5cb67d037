WITH RECURSIVE ${applied_documents},
${listed_headers},
listings AS (
    SELECT order_id, h.creation_date AS listed_as, d.creation_date AS stored_as, d.outcome IS NOT NULL AS loadable,
           order_id IN (SELECT order_id FROM shop_orders) AS was_stored
    FROM listed_headers AS h
    LEFT JOIN (SELECT * FROM applied_documents WHERE outcome = 'inserted') AS d USING (order_id)
),
passes(round_no, oldest) AS (
    SELECT 1, coalesce(min(creation_date), TIMESTAMP '2020-01-01') FROM shop_orders
    UNION ALL
    SELECT round_no + 1, min(stored_as)
    FROM passes
    JOIN listings ON listed_as >= oldest - INTERVAL 720 HOUR AND listed_as < oldest + INTERVAL 24 HOUR
    WHERE stored_as < oldest
    GROUP BY round_no
),
selected AS (
    SELECT DISTINCT round_no, oldest, order_id, loadable,
           was_stored OR (loadable AND round_no > min(round_no) OVER (PARTITION BY order_id)) AS is_stored
    FROM passes
    LEFT JOIN listings ON listed_as >= oldest - INTERVAL 720 HOUR AND listed_as < oldest + INTERVAL 24 HOUR
)
SELECT round_no, oldest - INTERVAL 720 HOUR AS range_start, oldest + INTERVAL 24 HOUR AS range_end,
       count(*) FILTER (is_stored) AS skipped,
       count(*) FILTER (NOT is_stored AND NOT loadable) AS missing,
       count(*) FILTER (NOT is_stored AND loadable) AS inserted
FROM selected
GROUP BY round_no, oldest

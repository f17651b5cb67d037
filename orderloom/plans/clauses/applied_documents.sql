${judged_documents},
-- Each order's newest document against the store, and those that a load applies.
decided_documents AS (
    SELECT d.*,
           CASE WHEN o.order_id IS NULL THEN 'inserted'
                WHEN coalesce(d.last_change, '-infinity') < o.last_change THEN 'stale'
                ELSE 'updated' END AS outcome
    FROM latest_documents AS d
    LEFT JOIN shop_orders AS o ON o.order_id = d.order_id
),
applied_documents AS MATERIALIZED (SELECT * FROM decided_documents WHERE outcome <> 'stale'),
applied_lines AS (
    SELECT order_id, last_change, document_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
    FROM applied_documents
)

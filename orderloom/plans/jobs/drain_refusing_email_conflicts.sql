WITH ${applied_buyers},
${profile_hits},
taken AS (SELECT order_id FROM order_backlog WHERE processing_status = 'pending' AND attempts < 3),
claims AS (
    SELECT order_id, customer_id, last_change, document_id, if(profile_id IS NULL, 1, 2) AS standing,
           coalesce(by_user_id.email, by_record_id.email, nullif(buyer ->> 'email', '')) AS email
    FROM applied_buyers
    SEMI JOIN taken USING (order_id)
    LEFT JOIN by_user_id USING (profile_id)
    LEFT JOIN by_record_id USING (profile_id)
),
-- An email stays with its stored holder, else goes to the guest known by it, else to the oldest claim.
holders AS (
    SELECT email, first(customer_id ORDER BY standing, last_change NULLS FIRST, document_id) AS holder_id
    FROM (SELECT email, customer_id, 0 AS standing FROM shop_customers UNION ALL BY NAME SELECT * FROM claims)
    GROUP BY email
),
refused AS (SELECT order_id FROM claims JOIN holders USING (email) WHERE holder_id <> customer_id),
settled AS (
    SELECT order_id, processing_status, attempts, last_error, d AS document, o AS stored,
           CASE WHEN d.outcome IS NULL THEN 'missing_document'
                WHEN order_id IN (FROM refused) THEN 'email_conflict' END AS error,
           CASE WHEN order_id NOT IN (FROM taken) THEN 'untouched'
                WHEN d.outcome IS NULL OR order_id IN (FROM refused) THEN 'failed'
                ELSE 'processed' END AS result,
           coalesce(lines.stored_lines, 0) AS stored_lines
    FROM order_backlog
    LEFT JOIN decided_documents AS d USING (order_id)
    LEFT JOIN shop_orders AS o USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS stored_lines FROM order_items GROUP BY order_id) AS lines USING (order_id)
)
SELECT order_id, result AS outcome,
       CASE result WHEN 'failed' THEN 'failed' WHEN 'untouched' THEN processing_status END AS processing_status,
       CASE result WHEN 'failed' THEN attempts + 1 WHEN 'untouched' THEN attempts END AS attempts,
       CASE result WHEN 'failed' THEN error WHEN 'untouched' THEN last_error END AS last_error,
       if(applied, document.status, stored.status) AS stored_status,
       if(applied, document.last_change, stored.last_change) AS stored_last_change,
       if(applied, len(document.items), stored_lines) AS item_rows
FROM (SELECT *, result = 'processed' AND document.outcome <> 'stale' AS applied FROM settled)

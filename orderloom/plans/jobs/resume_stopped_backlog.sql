WITH ${applied_documents}
SELECT order_id,
       if(d.outcome IS NULL, 'failed', 'processed') AS outcome,
       if(d.outcome IS NULL, attempts, NULL) AS attempts,
       if(d.outcome <> 'stale', d.status, o.status) AS stored_status,
       if(d.outcome <> 'stale', d.last_change, o.last_change) AS stored_last_change,
       if(d.outcome <> 'stale', len(items), (SELECT count(*) FROM order_items AS i WHERE i.order_id = o.order_id))
           AS item_rows
FROM order_backlog
LEFT JOIN decided_documents AS d USING (order_id)
LEFT JOIN shop_orders AS o USING (order_id)
WHERE processing_status = 'processing'

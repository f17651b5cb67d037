WITH ${applied_documents},
${listed_headers}
SELECT order_id, coalesce(outcome, 'missing_document') AS outcome,
       if(d.outcome <> 'stale', d.status, o.status) AS status,
       if(d.outcome <> 'stale', d.last_change, o.last_change) AS last_change,
       if(d.outcome <> 'stale', len(items), (SELECT count(*) FROM order_items AS i WHERE i.order_id = o.order_id))
           AS item_rows
FROM (SELECT DISTINCT order_id FROM listed_headers WHERE creation_date >= '2019-12-02' AND creation_date < '2020-01-02')
LEFT JOIN decided_documents AS d USING (order_id)
LEFT JOIN shop_orders AS o USING (order_id)

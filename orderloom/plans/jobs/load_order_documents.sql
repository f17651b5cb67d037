WITH ${applied_documents}
SELECT document_id, j.order_id,
       coalesce(nullif(j.verdict, 'valid'), d.outcome, 'superseded') AS outcome,
       len(a.items) AS item_rows, len(a.payments) AS payment_rows,
       len(a.shipments) AS shipment_rows, len(a.benefits) AS promotion_rows
FROM judged_documents AS j
LEFT JOIN decided_documents AS d USING (document_id)
LEFT JOIN applied_documents AS a USING (document_id)

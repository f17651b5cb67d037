WITH ${judged_documents}
SELECT document_id, verdict, order_id, creation_date, last_change, len(items)::INTEGER AS item_count
FROM judged_documents

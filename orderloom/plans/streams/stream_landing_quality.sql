WITH ${judged_documents}
SELECT date_trunc('hour', landed_at) AS window_start,
       count(*) AS documents,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'missing_order_id') AS missing_order_id,
       count(*) FILTER (verdict = 'duplicate_item') AS duplicate_item,
       count(*) FILTER (verdict = 'valid') AS valid,
       ((20000 * valid + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS valid_pct
FROM judged_documents
GROUP BY 1

WITH ${judged_documents},
${document_amounts}
SELECT timezone('America/Sao_Paulo', timezone('UTC', creation_date))::DATE AS local_date,
       count(*) AS orders,
       coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(line_revenue), 0)::BIGINT AS line_revenue
FROM latest_documents
JOIN document_amounts USING (order_id)
WHERE (doc ->> 'salesChannel') = '1' AND creation_date IS NOT NULL AND status IS DISTINCT FROM 'canceled'
GROUP BY 1

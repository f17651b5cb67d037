WITH ${applied_documents},
described AS (
    SELECT item ->> 'skuId' AS sku_id,
           list(item ORDER BY last_change DESC NULLS LAST, document_id DESC, pos DESC) AS ranked
    FROM applied_lines
    WHERE (item ->> 'skuId') <> ''
    GROUP BY 1
)
SELECT sku_id, if(created_at IS NULL, 'inserted', 'updated') AS action,
       coalesce([(i ->> 'productId') FOR i IN ranked IF (i ->> 'productId') <> ''][1], product_id) AS product_id,
       coalesce(nullif(ranked[1] ->> 'skuName', ''), nullif(ranked[1] ->> 'name', '')) AS sku_name,
       nullif(ranked[1] ->> 'refId', '') AS ref_id,
       nullif(ranked[1] ->> 'ean', '') AS ean
FROM described
LEFT JOIN skus USING (sku_id)
UNION ALL
SELECT sku_id, 'kept', product_id, sku_name, ref_id, ean
FROM skus ANTI JOIN described USING (sku_id)

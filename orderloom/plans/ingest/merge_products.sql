WITH ${applied_documents},
described AS (
    SELECT item ->> 'productId' AS product_id,
           first(item ORDER BY last_change DESC NULLS LAST, document_id DESC, pos DESC) AS item
    FROM applied_lines
    WHERE (item ->> 'productId') <> ''
    GROUP BY 1
)
SELECT product_id, if(created_at IS NULL, 'inserted', 'updated') AS action,
       nullif(item ->> 'name', '') AS product_name, nullif(item ->> 'brandName', '') AS brand,
       coalesce(created_at, TIMESTAMP '2020-01-01') AS created_at
FROM described
LEFT JOIN products USING (product_id)
UNION ALL
SELECT product_id, 'kept', product_name, brand, created_at
FROM products ANTI JOIN described USING (product_id)

WITH ${judged_documents},
${document_amounts}
SELECT order_id, total_value, items_value, shipping_value, discounts_value, tax_value, rounding_value
FROM document_amounts

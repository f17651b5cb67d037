WITH ${applied_documents}
SELECT order_id, true AS reloaded, status, last_change,
       len(items) AS item_rows, len(payments) AS payment_rows,
       len(shipments) AS shipment_rows, len(benefits) AS promotion_rows
FROM applied_documents
UNION ALL
SELECT order_id, false, status, last_change,
       (SELECT count(*) FROM order_items AS c WHERE c.order_id = o.order_id),
       (SELECT count(*) FROM order_payments AS c WHERE c.order_id = o.order_id),
       (SELECT count(*) FROM order_shipments AS c WHERE c.order_id = o.order_id),
       (SELECT count(*) FROM order_promotions AS c WHERE c.order_id = o.order_id)
FROM shop_orders AS o ANTI JOIN applied_documents USING (order_id)

SELECT order_id, creation_date FROM shop_orders ORDER BY creation_date DESC NULLS FIRST, order_id

WITH ${judged_documents},
lines AS (SELECT unnest(items) AS item FROM latest_documents),
counts AS (
    SELECT count(*) AS shop_orders,
           (SELECT count(*) FROM lines) AS order_items,
           coalesce(sum(len(payments)), 0)::BIGINT AS order_payments,
           coalesce(sum(len(shipments)), 0)::BIGINT AS order_shipments,
           coalesce(sum(len(benefits)), 0)::BIGINT AS order_promotions,
           (SELECT count(DISTINCT nullif(item ->> 'productId', '')) FROM lines) AS products,
           (SELECT count(DISTINCT nullif(item ->> 'skuId', '')) FROM lines) AS skus,
           count(shipping_address) + count(billing_address) AS addresses,
           count(DISTINCT coalesce('p' || nullif(buyer ->> 'userProfileId', ''),
                                   'e' || nullif(buyer ->> 'email', ''),
                                   'a' || order_id)) FILTER (buyer IS NOT NULL) AS shop_customers
    FROM latest_documents
)
UNPIVOT counts ON COLUMNS(*) INTO NAME table_name VALUE row_count

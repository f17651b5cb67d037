WITH ${listed_headers},
latest AS (
    SELECT *
    FROM listed_headers
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY last_change DESC NULLS LAST, list_page_id DESC, header_pos DESC) = 1
)
SELECT coalesce(h.order_id, o.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'not_stored'
            WHEN h.order_id IS NULL THEN 'not_listed'
            WHEN h.last_change > coalesce(o.last_change, '-infinity') THEN 'store_behind'
            WHEN o.last_change > coalesce(h.last_change, '-infinity') THEN 'store_ahead'
            WHEN h.status IS DISTINCT FROM o.status THEN 'status_differs' END AS finding,
       h.status AS listed_status, h.last_change AS listed_last_change,
       o.status AS stored_status, o.last_change AS stored_last_change
FROM latest AS h
FULL JOIN shop_orders AS o ON o.order_id = h.order_id
WHERE finding IS NOT NULL

WITH ${listed_headers},
store AS (SELECT min(creation_date) AS oldest FROM shop_orders),
spans AS (
    SELECT 'recent' AS mode, TIMESTAMP '2019-12-02' AS range_start, TIMESTAMP '2020-01-02' AS range_end
    UNION ALL
    SELECT 'rescan', coalesce(oldest, TIMESTAMP '2019-12-02') AS first_slice,
           range(first_slice, TIMESTAMP '2020-01-02', INTERVAL 24 HOUR)[-1] + INTERVAL 24 HOUR
    FROM store
    UNION ALL
    SELECT 'backfill', coalesce(oldest, TIMESTAMP '2020-01-01') - INTERVAL 30 DAY AS first_slice,
           first_slice + INTERVAL 31 DAY
    FROM store
)
SELECT DISTINCT mode, order_id
FROM listed_headers
JOIN spans ON creation_date >= range_start AND creation_date < range_end
WHERE mode = 'recent' OR order_id NOT IN (SELECT order_id FROM shop_orders)

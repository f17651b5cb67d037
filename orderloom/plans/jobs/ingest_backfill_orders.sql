WITH ${applied_documents},
${listed_headers},
span AS (
    SELECT oldest - INTERVAL 720 HOUR AS range_start, oldest + INTERVAL 24 HOUR AS range_end
    FROM (SELECT coalesce(min(creation_date), TIMESTAMP '2020-01-01') AS oldest FROM shop_orders)
),
${filled_gaps}
SELECT * FROM filled_gaps

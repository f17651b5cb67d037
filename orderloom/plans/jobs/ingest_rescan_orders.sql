WITH ${applied_documents},
${listed_headers},
span AS (
    SELECT range_start, range(range_start, TIMESTAMP '2020-01-02', INTERVAL 24 HOUR)[-1] + INTERVAL 24 HOUR AS range_end
    FROM (SELECT coalesce(min(creation_date), TIMESTAMP '2019-12-02') AS range_start FROM shop_orders)
),
${filled_gaps}
SELECT * FROM filled_gaps

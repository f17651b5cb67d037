-- Every header of a list page that names an order.
raw_headers AS (
    SELECT list_page_id, landed_at, paging.current_page, unnest(headers) AS header,
           (generate_subscripts(headers, 1) - 1)::INTEGER AS header_pos
    FROM order_list_pages
),
header_instants AS (
    SELECT text, ${instant_of_text} AS instant
    FROM (SELECT DISTINCT unnest([header.creation_date, header.last_change]) AS text FROM raw_headers)
),
listed_headers AS MATERIALIZED (
    SELECT list_page_id, header_pos, current_page, header.order_id,
           nullif(header.order_sequence, '') AS order_sequence,
           nullif(header.status, '') AS status,
           nullif(header.sales_channel, '') AS sales_channel,
           created.instant AS creation_date,
           changed.instant AS last_change,
           landed_at
    FROM raw_headers
    LEFT JOIN header_instants AS created ON created.text = header.creation_date
    LEFT JOIN header_instants AS changed ON changed.text = header.last_change
    WHERE header.order_id <> ''
)

-- What an ingest that skips stored orders does with the orders listed from `span`'s range_start to its range_end.
filled_gaps AS (
    SELECT order_id,
           CASE WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'skipped'
                ELSE coalesce(outcome, 'missing_document') END AS outcome,
           status, creation_date, len(items) AS item_rows
    FROM (SELECT DISTINCT order_id
          FROM listed_headers JOIN span ON creation_date >= range_start AND creation_date < range_end)
    LEFT JOIN (SELECT * FROM applied_documents WHERE outcome = 'inserted') USING (order_id)
)

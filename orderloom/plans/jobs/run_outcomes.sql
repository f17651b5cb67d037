WITH ${applied_documents},
outcomes AS (
    SELECT document_id, coalesce(nullif(j.verdict, 'valid'), d.outcome, 'superseded') AS outcome
    FROM judged_documents AS j
    LEFT JOIN decided_documents AS d USING (document_id)
),
counted AS (
    SELECT outcome, count(document_id) AS row_count, sum(count(document_id)) OVER () AS of_run
    FROM unnest(['malformed', 'missing_order_id', 'duplicate_item', 'superseded', 'stale', 'updated', 'inserted'])
        AS possible(outcome)
    LEFT JOIN outcomes USING (outcome)
    GROUP BY outcome
)
SELECT outcome, row_count,
       (((20000 * row_count + of_run) // nullif(2 * of_run, 0))::INTEGER * 0.01)::DECIMAL(5, 2) AS pct
FROM counted

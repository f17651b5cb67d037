WITH ${applied_documents},
transactions AS (
    SELECT order_id, unnest(json_extract(doc, '$.paymentData.transactions[*]')) AS txn FROM applied_documents
)
SELECT order_id,
       true AS reloaded,
       nullif(txn ->> 'transactionId', '') AS transaction_id,
       nullif(payment ->> 'id', '') AS payment_id,
       nullif(payment ->> 'group', '') AS payment_group,
       nullif(payment ->> 'paymentSystemName', '') AS payment_name,
       (payment ->> 'installments')::INTEGER AS installments,
       (payment ->> 'value')::BIGINT AS payment_value,
       nullif(payment ->> 'status', '') AS payment_status,
       nullif(payment ->> 'acquirer', '') AS gateway,
       nullif(payment ->> 'firstDigits', '') AS card_bin,
       nullif(payment ->> 'lastDigits', '') AS card_last4
FROM (SELECT *, unnest(json_extract(txn, '$.payments[*]')) AS payment FROM transactions)
UNION ALL
SELECT order_id, false, transaction_id, payment_id, payment_group, payment_name, installments, payment_value,
       payment_status, gateway, card_bin, card_last4
FROM order_payments ANTI JOIN applied_documents USING (order_id)

WITH stated AS (
    SELECT 'orders' AS table_name, customer_id AS id FROM raw_orders
    UNION ALL SELECT 'payments', order_id FROM raw_payments
    UNION ALL SELECT 'reviews', issue_key FROM investigation_reviews
), known AS (
    SELECT 'orders' AS table_name, customer_id AS id FROM ledger_customers
    UNION SELECT 'orders', customer_id FROM raw_customers
    UNION SELECT 'payments', order_id FROM ledger_orders
    UNION SELECT 'payments', order_id FROM raw_orders
    UNION SELECT 'reviews', order_id FROM ledger_orders
    UNION SELECT 'reviews', payment_id FROM ledger_payments
)
SELECT table_name, unknown.id AS stated_key, row_count, min(known.id) AS suggested_key
FROM (SELECT *, count(*) AS row_count FROM stated ANTI JOIN known USING (table_name, id) GROUP BY ALL) AS unknown
JOIN known USING (table_name)
WHERE lower(trim(nullif(unknown.id, ''), ' ' || chr(160))) = lower(trim(nullif(known.id, ''), ' ' || chr(160)))
GROUP BY ALL
HAVING count(*) = 1

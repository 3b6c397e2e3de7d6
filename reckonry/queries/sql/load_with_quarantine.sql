-- uses: sound_customers, sound_orders, sound_payments, sound_targets
WITH accepted_orders AS (
    FROM sound_orders
    WHERE customer_id IN (SELECT customer_id FROM sound_customers UNION SELECT customer_id FROM ledger_customers)
), accepted AS (
    SELECT 'customers' AS table_name, line_id, customer_id AS row_key,
           customer_id IN (SELECT customer_id FROM ledger_customers) AS is_stored
    FROM sound_customers
    UNION ALL
    SELECT 'orders', line_id, order_id, order_id IN (SELECT order_id FROM ledger_orders) FROM accepted_orders
    UNION ALL
    SELECT 'payments', line_id, payment_id, payment_id IN (SELECT payment_id FROM ledger_payments)
    FROM sound_payments
    WHERE order_id IN (SELECT order_id FROM accepted_orders UNION SELECT order_id FROM ledger_orders)
    UNION ALL
    SELECT 'targets', line_id, metric_date::VARCHAR, metric_date IN (SELECT metric_date FROM ledger_targets)
    FROM sound_targets
)
SELECT table_name, line_id,
       CASE
           WHEN is_faulty THEN 'invalid_field'
           WHEN row_key IS NULL THEN 'missing_parent'
           WHEN line_id < max(line_id) OVER (PARTITION BY table_name, row_key) THEN 'superseded'
           WHEN is_stored THEN 'replaced'
           ELSE 'inserted'
       END AS outcome
FROM (SELECT DISTINCT table_name, line_id FROM delivered_fields)
LEFT JOIN (SELECT DISTINCT table_name, line_id, true AS is_faulty FROM field_faults) USING (table_name, line_id)
LEFT JOIN accepted USING (table_name, line_id)

-- uses: sound_customers, sound_orders, sound_payments
WITH new_customers AS (
    SELECT customer_id FROM sound_customers EXCEPT SELECT customer_id FROM ledger_customers
), new_orders AS (
    SELECT order_id, arg_min(order_amount, line_id) AS amount
    FROM sound_orders ANTI JOIN ledger_orders USING (order_id)
    WHERE customer_id IN (FROM new_customers UNION SELECT customer_id FROM ledger_customers)
    GROUP BY ALL
), new_payments AS (
    SELECT payment_id, arg_min(payment_amount, line_id) AS amount
    FROM sound_payments ANTI JOIN ledger_payments USING (payment_id)
    WHERE order_id IN (SELECT order_id FROM new_orders UNION SELECT order_id FROM ledger_orders)
    GROUP BY ALL
), stored AS (
    SELECT 'orders' AS table_name, false AS is_new, order_amount AS amount FROM ledger_orders
    UNION ALL SELECT 'orders', true, amount FROM new_orders
    UNION ALL SELECT 'customers', false, NULL FROM ledger_customers
    UNION ALL SELECT 'customers', true, NULL FROM new_customers
    UNION ALL SELECT 'payments', false, payment_amount FROM ledger_payments
    UNION ALL SELECT 'payments', true, amount FROM new_payments
)
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
       count(is_new) AS rows_after, sum(amount)::DECIMAL(18, 2) AS total
FROM (SELECT unnest(['customers', 'orders', 'payments']) AS table_name) LEFT JOIN stored USING (table_name)
GROUP BY ALL

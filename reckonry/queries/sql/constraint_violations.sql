-- uses: field_faults
SELECT table_name, line_id, column_name, rule, row_key FROM field_faults
UNION ALL
SELECT 'orders', line_id, 'customer_id', 'foreign_key', nullif(order_id, '')
FROM raw_orders AS child
WHERE length(customer_id) BETWEEN 1 AND 20
  AND customer_id NOT IN (SELECT customer_id FROM ledger_customers)
  AND NOT EXISTS (FROM raw_customers WHERE customer_id = child.customer_id AND delivery_date <= child.delivery_date)
UNION ALL
SELECT 'payments', line_id, 'order_id', 'foreign_key', nullif(payment_id, '')
FROM raw_payments AS child
WHERE length(order_id) BETWEEN 1 AND 20
  AND order_id NOT IN (SELECT order_id FROM ledger_orders)
  AND NOT EXISTS (FROM raw_orders WHERE order_id = child.order_id AND delivery_date <= child.delivery_date)

-- uses: staged_orders, staged_customers
SELECT 'order_without_customer' AS issue_type, order_id AS issue_key
FROM staged_orders ANTI JOIN staged_customers USING (customer_id)

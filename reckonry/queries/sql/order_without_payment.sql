-- uses: staged_orders, staged_payments
SELECT 'order_without_payment' AS issue_type, order_id AS issue_key
FROM staged_orders ANTI JOIN staged_payments USING (order_id)

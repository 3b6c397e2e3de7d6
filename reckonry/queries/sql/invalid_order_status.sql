-- uses: staged_orders
SELECT 'invalid_order_status' AS issue_type, order_id AS issue_key
FROM staged_orders
WHERE status NOT IN ('completed', 'pending', 'cancelled')

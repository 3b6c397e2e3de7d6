-- uses: staged_orders
SELECT 'negative_order_value' AS issue_type, order_id AS issue_key
FROM staged_orders
WHERE least(order_amount, discount_amount) < 0

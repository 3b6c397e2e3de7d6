-- uses: staged_orders
SELECT DISTINCT 'duplicate_order' AS issue_type, order_id AS issue_key
FROM staged_orders
QUALIFY row_number() OVER (PARTITION BY order_id) = 2

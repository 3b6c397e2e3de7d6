-- The last delivered version of each order.
-- uses: staged_orders
FROM staged_orders WHERE order_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)

-- uses: staged_orders
SELECT unnest(range(min(order_date), max(order_date) + 1, INTERVAL 1 DAY))::DATE AS order_date FROM staged_orders

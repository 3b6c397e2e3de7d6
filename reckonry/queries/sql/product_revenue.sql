-- uses: staged_orders
SELECT order_date, product_category, count(DISTINCT order_id) AS orders, sum(net)::DECIMAL(18, 2) AS revenue
FROM staged_orders
WHERE status != 'cancelled'
GROUP BY ALL

-- uses: order_values, staged_customers
SELECT order_date, region, count(DISTINCT order_id) AS orders, sum(net_revenue)::DECIMAL(18, 2) AS revenue
FROM order_values JOIN staged_customers USING (customer_id)
GROUP BY ALL

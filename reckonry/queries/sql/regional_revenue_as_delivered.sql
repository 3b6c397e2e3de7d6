-- uses: current_orders, staged_customers
SELECT month_start, region, count(*) AS orders, sum(net)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month_start, net,
           (SELECT first(region ORDER BY line_id DESC) FROM staged_customers
            WHERE customer_id = sale.customer_id AND delivery_date <= sale.delivery_date) AS region
    FROM current_orders AS sale
    WHERE order_date IS NOT NULL AND status != 'cancelled'
)
GROUP BY ALL

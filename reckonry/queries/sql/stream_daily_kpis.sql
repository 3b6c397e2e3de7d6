-- uses: current_orders, current_payments
SELECT order_date, count(*) AS order_count, sum(net)::DECIMAL(18, 2) AS net_revenue,
       (round(10000 * count(paid_id) / count(*)) / 100)::DECIMAL(5, 2) AS payment_success_rate
FROM current_orders
LEFT JOIN (SELECT DISTINCT order_id AS paid_id FROM current_payments WHERE payment_status = 'success')
    ON paid_id = order_id
WHERE order_date IS NOT NULL AND status != 'cancelled'
GROUP BY ALL

-- uses: sales
SELECT metric_date, round(coalesce(sum(net), 0) * 1.05, 2)::DECIMAL(18, 2) AS target_revenue,
       0.80::DECIMAL(5, 4) AS target_payment_success_rate, count(order_id) AS target_order_count
FROM (SELECT unnest(range(min(order_date), max(order_date) + 1, INTERVAL 1 DAY))::DATE AS metric_date FROM ledger_orders)
LEFT JOIN sales ON order_date = metric_date
GROUP BY metric_date

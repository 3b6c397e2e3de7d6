-- uses: order_payment_outcome
SELECT order_date, count(*) AS order_count, sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
       (round(10000 * count(*) FILTER (paid_success) / count(*)) / 100)::DECIMAL(5, 2) AS payment_success_rate
FROM order_payment_outcome
GROUP BY ALL

-- uses: valued_orders
SELECT order_date, count(*) FILTER (is_live) AS order_count, sum(if(is_live, net, 0))::DECIMAL(18, 2) AS net_revenue,
       (round(10000 * count(*) FILTER (payment_status = 'success') / count(*)) / 100)::DECIMAL(5, 2)
           AS payment_success_rate
FROM valued_orders LEFT JOIN ledger_payments USING (order_id)
GROUP BY ALL

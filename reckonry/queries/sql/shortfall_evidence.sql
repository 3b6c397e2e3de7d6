-- uses: valued_orders
SELECT metric_date, sum(if(is_live, net, 0))::DECIMAL(18, 2) AS net_revenue,
       (target_revenue - net_revenue)::DECIMAL(18, 2) AS shortfall,
       target_order_count - count(*) FILTER (is_live) AS order_gap,
       sum(if(NOT is_live, net, 0))::DECIMAL(18, 2) AS cancelled_value,
       sum(if(is_live, discount_amount, 0))::DECIMAL(18, 2) AS discount_value,
       sum(if(is_live AND has_payment AND NOT is_paid, net, 0))::DECIMAL(18, 2) AS unsuccessful_value,
       sum(if(is_live AND NOT has_payment, net, 0))::DECIMAL(18, 2) AS no_payment_value
FROM ledger_targets LEFT JOIN valued_orders ON order_date = metric_date
GROUP BY metric_date, target_revenue, target_order_count
HAVING shortfall > 0

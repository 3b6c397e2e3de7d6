-- uses: sales
SELECT order_date AS metric_date,
       CASE
           WHEN target_revenue IS NULL THEN 'missing'
           WHEN target_revenue = 0 THEN 'zero'
           WHEN 5 * target_revenue * month_orders
               NOT BETWEEN month_revenue * target_order_count AND 25 * month_revenue * target_order_count
               THEN 'implausible'
       END AS problem,
       target_revenue, target_order_count, net_revenue
FROM (SELECT month_start, order_date, sum(net)::DECIMAL(18, 2) AS net_revenue FROM sales GROUP BY ALL)
JOIN (SELECT month_start, sum(net) AS month_revenue, count(*) AS month_orders FROM sales GROUP BY ALL) USING (month_start)
LEFT JOIN ledger_targets ON ledger_targets.metric_date = order_date
WHERE problem IS NOT NULL AND net_revenue > 0

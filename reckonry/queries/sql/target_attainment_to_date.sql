-- uses: sales
WITH entries AS (
    SELECT order_date AS day, sum(if(is_live, net, 0)) AS revenue, count(*) FILTER (is_live) AS orders,
           0 AS target_revenue, 0 AS target_orders
    FROM valued_orders
    GROUP BY order_date
    UNION ALL
    SELECT metric_date, 0, 0, target_revenue, target_order_count FROM ledger_targets
)
SELECT calendar_date, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue_to_date,
       coalesce(sum(orders), 0)::BIGINT AS orders_to_date,
       coalesce(sum(target_revenue), 0)::DECIMAL(18, 2) AS target_revenue_to_date,
       coalesce(sum(target_orders), 0)::BIGINT AS target_orders_to_date,
       (revenue_to_date - target_revenue_to_date)::DECIMAL(18, 2) AS variance_to_date,
       if(variance_to_date < 0, 'below_target', 'on_target') AS revenue_status,
       if(orders_to_date < target_orders_to_date, 'below_target', 'on_target') AS order_status
FROM (SELECT unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY))::DATE AS calendar_date FROM entries)
LEFT JOIN entries ON day BETWEEN date_trunc('month', calendar_date) AND calendar_date
GROUP BY calendar_date

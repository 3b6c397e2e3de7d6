-- uses: daily_kpis_by_attempt, sales
WITH by_order AS (
    SELECT order_date, count(*) AS orders, sum(net) AS revenue,
           (round(10000 * count(*) FILTER (is_paid) / count(*)) / 100)::DECIMAL(5, 2) AS order_rate
    FROM sales
    GROUP BY ALL
)
SELECT order_date, coalesce(orders, 0) AS order_count, coalesce(revenue, 0)::DECIMAL(18, 2) AS order_revenue, order_rate,
       by_attempt.order_count AS attempt_count, net_revenue AS attempt_revenue, payment_success_rate AS attempt_rate,
       (attempt_revenue - order_revenue)::DECIMAL(18, 2) AS revenue_gap
FROM daily_kpis_by_attempt AS by_attempt LEFT JOIN by_order USING (order_date)

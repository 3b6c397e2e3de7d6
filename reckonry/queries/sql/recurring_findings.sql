-- uses: assessed_days
WITH raised AS (SELECT *, unnest(reasons) AS reason FROM assessed_days),
starts AS (
    SELECT reason, order_date AS first_date
    FROM raised
    QUALIFY count(*) OVER (PARTITION BY reason ORDER BY order_date RANGE INTERVAL 3 DAYS PRECEDING) = 1
)
SELECT r.reason, first_date, max(order_date) AS last_date, count(*) AS findings,
       sum(if(net_revenue < target_revenue, target_revenue - net_revenue, 0))::DECIMAL(18, 2) AS shortfall,
       min(payment_success_rate) AS lowest_success_rate, sum(len(quality_issue_keys))::BIGINT AS issue_count
FROM raised r ASOF JOIN starts s ON r.reason = s.reason AND order_date >= first_date
GROUP BY r.reason, first_date
HAVING findings > 1

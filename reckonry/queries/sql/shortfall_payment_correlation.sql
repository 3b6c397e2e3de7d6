-- uses: sales
WITH days AS (
    SELECT month_start, (sum(net) * 100)::DOUBLE / (target_revenue * 100)::DOUBLE AS attainment,
           count(*) FILTER (is_paid) / count(*) AS paid_share, sum(net) < target_revenue AS revenue_miss,
           count(*) FILTER (is_paid) < target_payment_success_rate * count(*) AS payment_miss
    FROM sales JOIN ledger_targets ON metric_date = order_date
    WHERE target_revenue > 0
    GROUP BY month_start, order_date, target_revenue, target_payment_success_rate
)
SELECT month_start, count(*) AS day_count, count(*) FILTER (revenue_miss) AS revenue_miss_days,
       count(*) FILTER (payment_miss) AS payment_miss_days,
       count(*) FILTER (revenue_miss AND payment_miss) AS both_miss_days,
       if(day_count >= 3 AND count(DISTINCT attainment) > 1 AND count(DISTINCT paid_share) > 1,
          corr(attainment, paid_share), NULL) AS correlation
FROM days
GROUP BY month_start

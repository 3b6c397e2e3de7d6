-- uses: period_measures
WITH days AS (FROM period_measures WHERE grain = 'day')
SELECT calendar_date, coalesce(total_revenue, 0) AS total_revenue, coalesce(order_count, 0) AS order_count,
       payment_success_rate, revenue_variance, coalesce(revenue_status, 'on_target') AS revenue_status,
       coalesce(quality_issue_count, 0) AS quality_issue_count
FROM (SELECT unnest(range(min(period_start), max(period_start) + 1, INTERVAL 1 DAY))::DATE AS calendar_date FROM days)
LEFT JOIN days ON period_start = calendar_date

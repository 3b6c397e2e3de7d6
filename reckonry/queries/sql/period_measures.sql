-- The six dashboard measures of every day, week, month and quarter that holds anything.
-- uses: ledger_issues
WITH entries AS (
    SELECT order_date AS day, if(is_live, net, NULL) AS revenue FROM valued_orders
    UNION ALL BY NAME SELECT payment_date AS day, payment_status = 'success' AS succeeded FROM ledger_payments
    UNION ALL BY NAME SELECT metric_date AS day, target_revenue FROM ledger_targets
    UNION ALL BY NAME SELECT issue_date AS day, issue_key FROM ledger_issues
)
SELECT grain, date_trunc(grain, day)::DATE AS period_start, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS total_revenue,
       count(revenue) AS order_count,
       (round(10000 * count(*) FILTER (succeeded) / nullif(count(succeeded), 0)) / 100)::DECIMAL(5, 2)
           AS payment_success_rate,
       (total_revenue - sum(target_revenue))::DECIMAL(18, 2) AS revenue_variance,
       if(revenue_variance < 0, 'below_target', 'on_target') AS revenue_status, count(issue_key) AS quality_issue_count
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS grain FROM entries)
GROUP BY grain, period_start

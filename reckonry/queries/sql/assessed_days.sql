-- Every day of the ledger with its issue keys and the reasons to investigate it.
-- uses: daily_kpis_by_attempt, ledger_issues
WITH days AS (
    SELECT *, coalesce((SELECT list(issue_key ORDER BY issue_key) FROM ledger_issues WHERE issue_date = order_date), [])
                  AS quality_issue_keys
    FROM daily_kpis_by_attempt LEFT JOIN ledger_targets ON metric_date = order_date
)
SELECT *,
       if(net_revenue < target_revenue, ['revenue_below_target'], [])
           || if(payment_success_rate < 100 * target_payment_success_rate, ['payment_success_below_target'], [])
           || if(quality_issue_keys != [], ['data_quality_issue'], []) AS reasons,
       CASE WHEN quality_issue_keys != [] THEN 'high' WHEN reasons != [] THEN 'medium' END AS severity
FROM days

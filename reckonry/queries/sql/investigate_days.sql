-- uses: assessed_days
SELECT order_date AS finding_date, severity, reasons, net_revenue, target_revenue, payment_success_rate,
       quality_issue_keys
FROM assessed_days
WHERE reasons != []

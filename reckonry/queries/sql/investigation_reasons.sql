-- uses: assessed_days
SELECT order_date, severity, reasons, len(quality_issue_keys) AS issue_count FROM assessed_days

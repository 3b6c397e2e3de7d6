-- uses: ledger_issues
SELECT (SELECT count(*) FROM ledger_orders) AS orders_loaded, (SELECT count(*) FROM ledger_payments) AS payments_loaded,
       count(*) AS issues_exported
FROM ledger_issues

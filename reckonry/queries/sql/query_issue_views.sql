-- uses: ledger_issues
SELECT issue_type, issue_key FROM ledger_issues

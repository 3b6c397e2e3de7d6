-- uses: ledger_issues
SELECT * EXCLUDE (at_stake) FROM ledger_issues

-- uses: ledger_issues
SELECT issue_date, issue_type, count(*) AS issue_count, sum(at_stake)::DECIMAL(18, 2) AS amount_at_stake
FROM ledger_issues
GROUP BY ALL

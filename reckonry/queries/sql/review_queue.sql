-- uses: ledger_issues
SELECT issue_type, issue_key, issue_date, at_stake::DECIMAL(18, 2) AS amount_at_stake,
       row_number() OVER (ORDER BY at_stake DESC, issue_date, issue_key, issue_type) AS queue_position
FROM ledger_issues ANTI JOIN investigation_reviews USING (issue_key)

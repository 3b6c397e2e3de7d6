-- uses: ledger_issues
SELECT issue_type, issue_key, issue_date, count(review_id) OVER issue AS review_count,
       review_id, severity, reviewer, decision, reviewer_notes, reviewed_at
FROM ledger_issues LEFT JOIN investigation_reviews USING (issue_key)
WINDOW issue AS (PARTITION BY issue_type, issue_key)
QUALIFY review_id IS NOT DISTINCT FROM max(review_id) OVER issue

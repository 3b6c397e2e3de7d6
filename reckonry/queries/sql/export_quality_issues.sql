-- uses: quality_issues_dated
SELECT *, row_number() OVER (ORDER BY issue_date, issue_key, issue_type) AS sort_position FROM quality_issues_dated

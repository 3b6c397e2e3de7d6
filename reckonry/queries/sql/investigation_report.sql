-- uses: investigate_days
SELECT '2026-01-02T00:00:00+00:00' AS generated_at, true AS read_only,
       coalesce(list(finding_date::VARCHAR ORDER BY finding_date), []) AS finding_dates,
       count(*) FILTER (severity = 'high') AS high_count, count(*) FILTER (severity = 'medium') AS medium_count,
       (SELECT count(*) FROM ledger_issues) AS quality_issue_count,
       coalesce(sum(len(quality_issue_keys)), 0)::BIGINT AS attached_issue_count
FROM investigate_days

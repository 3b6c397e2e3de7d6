SELECT review_id, NULL::BIGINT AS submission_id, * EXCLUDE (review_id) FROM investigation_reviews
UNION ALL
SELECT (SELECT coalesce(max(review_id), 0) FROM investigation_reviews) + row_number() OVER (ORDER BY submission_id),
       * REPLACE (coalesce(reviewed_at, TIMESTAMPTZ '2026-01-02 00:00:00+00') AS reviewed_at)
FROM (SELECT DISTINCT * FROM review_inbox)
WHERE length(issue_key) <= 20 AND length(reviewer) <= 100 AND length(decision) <= 30
  AND severity IN ('low', 'medium', 'high')

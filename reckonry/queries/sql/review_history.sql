SELECT * EXCLUDE (issue_key), row_number() OVER (ORDER BY review_id DESC) AS sort_position FROM investigation_reviews

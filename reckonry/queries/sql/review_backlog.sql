-- uses: ledger_issues
WITH lifetimes AS (
    SELECT issue_date AS opened_on,
           if(count(review_id) > 0, greatest(issue_date, make_timestamp(epoch_us(min(reviewed_at)))::DATE), NULL)
               AS reviewed_on
    FROM ledger_issues LEFT JOIN investigation_reviews USING (issue_key)
    GROUP BY issue_type, issue_key, issue_date
), calendar AS (
    SELECT unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT unnest([opened_on, reviewed_on]) AS day FROM lifetimes)
)
SELECT calendar_date, count(*) FILTER (opened_on = calendar_date) AS opened,
       count(*) FILTER (reviewed_on = calendar_date) AS reviewed,
       count(*) FILTER (reviewed_on IS NULL OR reviewed_on > calendar_date) AS backlog
FROM calendar JOIN lifetimes ON opened_on <= calendar_date
GROUP BY ALL

-- uses: sales
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM ledger_customers
)
SELECT cohort_month, month_start, date_diff('month', cohort_month, month_start)::INT AS months_since_signup, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS orders, sum(net)::DECIMAL(18, 2) AS revenue
FROM sales JOIN cohorts USING (customer_id)
GROUP BY ALL

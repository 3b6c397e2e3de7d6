-- uses: staged_payments
SELECT order_id, max(went_through) AS paid_success, count(*) AS attempts, count(*) FILTER (went_through) AS successes,
       coalesce(sum(payment_amount) FILTER (went_through), 0)::DECIMAL(18, 2) AS amount_paid,
       min(payment_date) FILTER (went_through) AS first_paid_date,
       max(payment_date) FILTER (went_through) AS last_paid_date
FROM (SELECT *, payment_status = 'success' AS went_through FROM staged_payments)
GROUP BY ALL

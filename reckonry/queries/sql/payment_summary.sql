-- uses: staged_payments
SELECT payment_date, payment_status, count(*) AS payments, sum(payment_amount)::DECIMAL(18, 2) AS amount
FROM staged_payments
GROUP BY ALL

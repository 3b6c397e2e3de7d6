-- The last delivered version of each payment.
-- uses: staged_payments
FROM staged_payments WHERE payment_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY payment_id)

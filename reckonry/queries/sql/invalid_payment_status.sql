-- uses: staged_payments
SELECT 'invalid_payment_status' AS issue_type, payment_id AS issue_key
FROM staged_payments
WHERE payment_status NOT IN ('success', 'failed', 'pending')

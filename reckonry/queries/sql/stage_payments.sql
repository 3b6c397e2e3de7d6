-- uses: staged_payments
SELECT * EXCLUDE (delivery_date) FROM staged_payments

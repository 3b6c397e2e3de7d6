-- uses: sound_payments
SELECT * EXCLUDE (line_id, delivery_date), line_id AS source_line_id
FROM (FROM sound_payments UNION ALL BY NAME FROM ledger_payments)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY line_id DESC NULLS LAST) = 1

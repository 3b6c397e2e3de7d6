-- uses: typed_payments, field_faults
SELECT * FROM typed_payments WHERE line_id NOT IN (SELECT line_id FROM field_faults WHERE table_name = 'payments')

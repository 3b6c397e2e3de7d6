-- uses: typed_customers, field_faults
SELECT * FROM typed_customers WHERE line_id NOT IN (SELECT line_id FROM field_faults WHERE table_name = 'customers')

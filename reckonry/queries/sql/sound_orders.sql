-- uses: typed_orders, field_faults
SELECT * FROM typed_orders WHERE line_id NOT IN (SELECT line_id FROM field_faults WHERE table_name = 'orders')

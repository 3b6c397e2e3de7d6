-- uses: typed_targets, field_faults
SELECT * FROM typed_targets WHERE line_id NOT IN (SELECT line_id FROM field_faults WHERE table_name = 'targets')

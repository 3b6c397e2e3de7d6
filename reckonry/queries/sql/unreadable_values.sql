-- uses: field_faults
SELECT table_name, line_id, column_name, text AS value FROM field_faults WHERE rule = 'type'

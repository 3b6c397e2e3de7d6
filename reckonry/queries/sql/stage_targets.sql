-- uses: typed_targets
SELECT * EXCLUDE (delivery_date) FROM typed_targets

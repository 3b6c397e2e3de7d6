-- uses: staged_customers
SELECT * EXCLUDE (delivery_date) FROM staged_customers

-- uses: staged_orders
SELECT * EXCLUDE (delivery_date, net) FROM staged_orders

-- uses: staged_orders
SELECT line_id, order_id, customer_id, order_date, net AS net_revenue FROM staged_orders WHERE status != 'cancelled'

-- uses: staged_orders, staged_customers
SELECT line_id,
       unnest(if(status NOT IN ('completed', 'pending', 'cancelled'), ['invalid_order_status'], [])
              || if(least(order_amount, discount_amount) < 0, ['negative_order_value'], [])
              || if(known_id IS NULL, ['order_without_customer'], [])) AS issue_type,
       order_id AS issue_key, delivery_date
FROM staged_orders LEFT JOIN (SELECT DISTINCT customer_id AS known_id FROM staged_customers) ON known_id = customer_id

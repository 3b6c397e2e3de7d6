-- uses: duplicate_order, order_without_customer, order_without_payment, invalid_order_status, invalid_payment_status, negative_order_value
FROM duplicate_order
UNION ALL FROM order_without_customer
UNION ALL FROM order_without_payment
UNION ALL FROM invalid_order_status
UNION ALL FROM invalid_payment_status
UNION ALL FROM negative_order_value

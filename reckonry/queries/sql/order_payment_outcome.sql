-- uses: order_values, staged_payments
SELECT *, EXISTS (FROM staged_payments WHERE order_id = sale.order_id AND payment_status = 'success') AS paid_success
FROM order_values AS sale

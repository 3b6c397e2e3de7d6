-- uses: valued_orders
SELECT payment_id, order_id, payment_amount, lag(payment_id) OVER same_amount AS previous_payment_id,
       (payment_date - lag(payment_date) OVER same_amount)::INT AS days_apart
FROM ledger_payments JOIN valued_orders USING (order_id)
WHERE payment_status = 'success' AND payment_amount > 0
WINDOW same_amount AS (PARTITION BY order_id, payment_amount ORDER BY payment_date, payment_id)
QUALIFY previous_payment_id IS NOT NULL
    AND sum(payment_amount) OVER (PARTITION BY order_id ORDER BY payment_date, payment_id) > net

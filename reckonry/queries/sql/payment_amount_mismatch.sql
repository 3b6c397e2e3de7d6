-- uses: valued_orders
SELECT payment_id, order_id, payment_date, payment_amount, net AS amount_due, (payment_amount - net)::DECIMAL(18, 2) AS difference
FROM valued_orders JOIN ledger_payments USING (order_id)
WHERE difference != 0

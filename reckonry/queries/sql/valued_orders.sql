-- The ledger's orders with their net, and whether they count as revenue, have a payment and were paid.
SELECT *, (order_amount - discount_amount)::DECIMAL(18, 2) AS net, date_trunc('month', order_date)::DATE AS month_start,
       status != 'cancelled' AS is_live,
       order_id IN (SELECT order_id FROM ledger_payments) AS has_payment,
       order_id IN (SELECT order_id FROM ledger_payments WHERE payment_status = 'success') AS is_paid
FROM ledger_orders

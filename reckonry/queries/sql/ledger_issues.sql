-- The ledger's unpaid orders and mismatched payments, with the money at stake.
-- uses: valued_orders
SELECT 'order_without_payment' AS issue_type, order_date AS issue_date, 'order' AS entity_type, order_id AS issue_key,
       abs(net) AS at_stake
FROM valued_orders
WHERE NOT has_payment
UNION ALL
SELECT 'payment_amount_mismatch', payment_date, 'payment', payment_id, abs(payment_amount - net) AS at_stake
FROM valued_orders JOIN ledger_payments USING (order_id)
WHERE at_stake > 0

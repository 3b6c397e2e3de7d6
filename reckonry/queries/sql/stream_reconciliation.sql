-- uses: valued_orders
WITH matches AS (
    FROM valued_orders JOIN ledger_payments USING (order_id) WHERE payment_date - order_date BETWEEN 0 AND 30
)
SELECT 'payment_amount_mismatch' AS issue_type, payment_id AS issue_key, payment_date AS issue_date
FROM matches
WHERE payment_amount != net
UNION ALL
SELECT 'order_without_payment', order_id, order_date FROM ledger_orders ANTI JOIN matches USING (order_id)

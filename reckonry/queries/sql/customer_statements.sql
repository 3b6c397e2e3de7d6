-- uses: sales
SELECT *, (sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_date, entry_type, entry_id))::DECIMAL(18, 2) AS balance
FROM (
    SELECT 'order' AS entry_type, order_id AS entry_id, customer_id, order_date AS entry_date, net AS amount FROM sales
    UNION ALL
    SELECT 'payment', payment_id, customer_id, payment_date, -payment_amount
    FROM ledger_payments JOIN ledger_orders USING (order_id)
    WHERE payment_status = 'success'
)

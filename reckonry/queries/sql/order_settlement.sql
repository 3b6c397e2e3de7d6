-- uses: valued_orders
SELECT order_id, if(is_live, net, 0)::DECIMAL(18, 2) AS amount_due,
       sum(if(payment_status = 'success', payment_amount, 0))::DECIMAL(18, 2) AS amount_paid,
       (amount_due - amount_paid)::DECIMAL(18, 2) AS balance, count(payment_id) AS attempts,
       CASE
           WHEN balance = 0 THEN 'settled'
           WHEN balance < 0 THEN 'overpaid'
           WHEN amount_paid = 0 THEN 'unpaid'
           ELSE 'underpaid'
       END AS settlement,
       max(payment_date) FILTER (payment_status = 'success') AS last_paid_date
FROM valued_orders LEFT JOIN ledger_payments USING (order_id)
GROUP BY order_id, is_live, net

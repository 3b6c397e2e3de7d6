-- uses: valued_orders
WITH facts AS (
    SELECT o.order_id, order_date, net, status, signup_date, min(payment_date) AS first_paid,
           coalesce(sum(payment_amount), 0)::DECIMAL(18, 2) AS paid
    FROM valued_orders o
    LEFT JOIN ledger_customers USING (customer_id)
    LEFT JOIN ledger_payments p ON p.order_id = o.order_id AND payment_status = 'success'
    GROUP BY ALL
), found AS (
    SELECT *, 'completed_but_unpaid' AS inconsistency FROM facts WHERE status = 'completed' AND net > 0 AND paid = 0
    UNION ALL SELECT *, 'pending_but_paid' FROM facts WHERE status = 'pending' AND net > 0 AND paid >= net
    UNION ALL SELECT *, 'cancelled_but_paid' FROM facts WHERE status = 'cancelled' AND paid > 0
    UNION ALL SELECT *, 'discount_above_amount' FROM facts WHERE net < 0
    UNION ALL SELECT *, 'paid_before_ordered' FROM facts WHERE first_paid < order_date
    UNION ALL SELECT *, 'ordered_before_signup' FROM facts WHERE order_date < signup_date
)
SELECT order_id, order_date, net AS net_value, paid AS amount_paid, inconsistency FROM found

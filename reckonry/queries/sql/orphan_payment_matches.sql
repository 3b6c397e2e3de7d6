-- uses: current_orders, current_payments
WITH orphans AS (
    FROM current_payments ANTI JOIN current_orders USING (order_id) ANTI JOIN ledger_orders USING (order_id)
), unpaid AS (
    FROM current_orders ANTI JOIN current_payments USING (order_id) ANTI JOIN ledger_payments USING (order_id)
)
SELECT payment_id, orphans.order_id AS stated_order_id, count(unpaid.order_id) AS candidate_count,
       first(unpaid.order_id ORDER BY order_date DESC, unpaid.order_id) AS suggested_order_id
FROM orphans LEFT JOIN unpaid ON net = payment_amount AND order_date BETWEEN payment_date - 14 AND payment_date
GROUP BY payment_id, orphans.order_id

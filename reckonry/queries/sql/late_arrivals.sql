-- uses: staged_orders, staged_payments
WITH delivered AS (
    SELECT 'orders' AS table_name, delivery_date, order_id AS id, order_date AS day, order_amount AS amount
    FROM staged_orders
    UNION ALL
    SELECT 'payments', delivery_date, payment_id, payment_date, payment_amount FROM staged_payments
), judged AS (
    SELECT *,
           day < (SELECT max(delivery_date) FROM delivered
                  WHERE table_name = d.table_name AND delivery_date < d.delivery_date) AS is_late,
           id IS NOT NULL AND delivery_date = min(delivery_date) OVER (PARTITION BY table_name, id) AS is_new
    FROM delivered AS d
)
SELECT table_name, delivery_date, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
       count(*) FILTER (is_late AND is_new) AS late_new_rows,
       coalesce(sum(amount) FILTER (is_late), 0)::DECIMAL(18, 2) AS late_amount,
       (max(delivery_date - day) FILTER (is_late))::INT AS max_days_late
FROM judged
GROUP BY ALL

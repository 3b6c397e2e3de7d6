WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_date, payment_id) AS place,
           count(*) OVER (PARTITION BY order_id) AS made
    FROM ledger_payments
), recoveries AS (
    SELECT order_id, min(place) AS needed, arg_min(payment_amount, place) AS recovered
    FROM attempts
    WHERE payment_status = 'success'
    GROUP BY ALL
)
SELECT date_trunc('month', payment_date)::DATE AS month_start, payment_method, count(*) AS failed_orders,
       count(*) FILTER (made > 1) AS retried_orders, count(needed) AS recovered_orders,
       coalesce(sum(recovered), 0)::DECIMAL(18, 2) AS recovered_amount, avg(needed) AS mean_attempts, max(made) AS max_attempts
FROM attempts LEFT JOIN recoveries USING (order_id)
WHERE place = 1 AND payment_status = 'failed'
GROUP BY ALL

-- uses: sales
WITH month_ends AS (
    SELECT DISTINCT last_day(day) AS as_of_date
    FROM (SELECT unnest(range(min(order_date), max(order_date) + 1, INTERVAL 1 DAY))::DATE AS day FROM ledger_orders)
), debts AS (
    SELECT as_of_date, as_of_date - order_date AS age,
           net - sum(if(payment_status = 'success' AND payment_date <= as_of_date, payment_amount, 0)) AS owed
    FROM sales JOIN month_ends ON order_date <= as_of_date LEFT JOIN ledger_payments USING (order_id)
    GROUP BY as_of_date, order_id, order_date, net
)
SELECT as_of_date,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over_90' END
           AS age_bucket,
       count(*) AS open_orders, sum(owed)::DECIMAL(18, 2) AS open_amount
FROM debts
WHERE owed > 0
GROUP BY ALL

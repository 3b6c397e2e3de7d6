-- uses: sales
WITH waits AS (
    SELECT month_start, segment,
           (SELECT min(payment_date) FROM ledger_payments WHERE order_id = sales.order_id AND payment_status = 'success')
               - order_date AS wait
    FROM sales JOIN ledger_customers USING (customer_id)
)
SELECT month_start, segment, count(*) AS orders, count(wait) AS paid_orders, avg(wait) AS mean_days,
       list(wait ORDER BY wait NULLS LAST)[(50 * paid_orders + 99) // 100]::INT AS median_days,
       list(wait ORDER BY wait NULLS LAST)[(90 * paid_orders + 99) // 100]::INT AS p90_days
FROM waits
GROUP BY month_start, segment

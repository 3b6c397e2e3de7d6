-- uses: sales
WITH days AS (
    SELECT region, segment, product_category, order_date, sum(net)::DECIMAL(18, 2) AS revenue
    FROM sales JOIN ledger_customers USING (customer_id)
    GROUP BY ALL
), compared AS (
    SELECT *, sum(revenue) OVER earlier AS history, count(*) OVER earlier AS known
    FROM days
    WINDOW earlier AS (PARTITION BY region, segment, product_category ORDER BY order_date ROWS 7 PRECEDING EXCLUDE CURRENT ROW)
)
SELECT * EXCLUDE (history, known), history::DOUBLE / known AS baseline,
       CASE
           WHEN revenue * known < 0.80 * history THEN 'revenue_drop'
           WHEN revenue * known > 1.50 * history THEN 'revenue_spike'
       END AS anomaly_type
FROM compared
WHERE anomaly_type IS NOT NULL

-- uses: daily_kpis
WITH days AS (
    SELECT *, row_number() OVER (ORDER BY order_date NULLS LAST) AS place FROM daily_kpis
), compared AS (
    SELECT day.order_date, day.net_revenue, sum(earlier.net_revenue) AS history, count(earlier.net_revenue) AS known
    FROM days AS day LEFT JOIN days AS earlier ON day.place - earlier.place BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT order_date, net_revenue, history::DOUBLE / known AS previous_7_day_avg,
       CASE
           WHEN known = 0 THEN 'insufficient_history'
           WHEN net_revenue * known < 0.80 * history THEN 'revenue_drop'
           WHEN net_revenue * known > 1.50 * history THEN 'revenue_spike'
           ELSE 'normal'
       END AS anomaly_type
FROM compared

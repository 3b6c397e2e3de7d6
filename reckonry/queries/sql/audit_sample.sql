-- uses: sales
WITH lined_up AS (
    SELECT order_id, month_start, net, sum(net) OVER (PARTITION BY month_start) AS month_total,
           sum(net) OVER (PARTITION BY month_start ORDER BY order_date, order_id) AS reached
    FROM sales
    WHERE net > 0
)
SELECT order_id, month_start, net AS net_revenue, count(*)::INT AS hits
FROM (SELECT *, unnest(range(1, 50, 2)) * month_total AS point FROM lined_up)
WHERE 50 * (reached - net) < point AND point <= 50 * reached
GROUP BY ALL

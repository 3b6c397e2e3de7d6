SELECT order_id, count(*) AS copies, min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM raw_orders
WHERE order_id != ''
GROUP BY ALL
HAVING copies > 1

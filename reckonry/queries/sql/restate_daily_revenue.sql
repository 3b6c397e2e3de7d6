-- Sums all orders afresh as they stand before and after each delivery.
-- uses: sound_orders
WITH moments AS (
    SELECT delivery_date AS delivered, unnest([false, true]) AS is_after
    FROM (SELECT DISTINCT delivery_date FROM sound_orders)
), standing AS (
    FROM moments
    JOIN (FROM sound_orders UNION ALL BY NAME SELECT *, '-infinity'::DATE AS delivery_date FROM ledger_orders)
        ON delivery_date < delivered + is_after::INT
    QUALIFY row_number() OVER (PARTITION BY delivered, is_after, order_id ORDER BY delivery_date DESC, line_id DESC) = 1
)
SELECT delivered AS delivery_date, order_date, count(*) FILTER (NOT is_after) AS orders_before,
       count(*) FILTER (is_after) AS orders_after,
       sum(if(is_after, 0, order_amount - discount_amount))::DECIMAL(18, 2) AS revenue_before,
       sum(if(is_after, order_amount - discount_amount, 0))::DECIMAL(18, 2) AS revenue_after
FROM standing
WHERE status != 'cancelled'
GROUP BY delivered, order_date
HAVING orders_before != orders_after OR revenue_before != revenue_after

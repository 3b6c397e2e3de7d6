-- uses: sound_orders
WITH winners AS (
    SELECT * EXCLUDE (line_id, delivery_date) FROM sound_orders QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
), changed AS (
    FROM winners EXCEPT FROM ledger_orders
)
SELECT *, if(order_id IN (SELECT order_id FROM ledger_orders), 'updated', 'inserted') AS change_type FROM changed
UNION ALL
SELECT *, 'unchanged' FROM ledger_orders ANTI JOIN changed USING (order_id)

-- uses: sound_orders
WITH versions AS (
    SELECT line_id, delivery_date, COLUMNS(* EXCLUDE (line_id, delivery_date))::VARCHAR
    FROM (FROM sound_orders UNION ALL BY NAME FROM ledger_orders)
)
SELECT line_id, column_name, order_id, delivery_date,
       lag(new_value) OVER (PARTITION BY order_id, column_name ORDER BY line_id NULLS FIRST) AS old_value, new_value
FROM versions UNPIVOT (new_value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, delivery_date, order_id))))
QUALIFY old_value != new_value

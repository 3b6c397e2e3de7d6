-- One row per delivered field, with its text; empty text is null.
SELECT table_name, line_id, delivery_date, nullif(row_key, '') AS row_key, column_name, nullif(text, '') AS text
FROM (
    SELECT 'customers' AS table_name, * FROM (SELECT customer_id AS row_key, * FROM raw_customers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_key, line_id, delivery_date))))
    UNION ALL
    SELECT 'orders', * FROM (SELECT order_id AS row_key, * FROM raw_orders)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_key, line_id, delivery_date))))
    UNION ALL
    SELECT 'payments', * FROM (SELECT payment_id AS row_key, * FROM raw_payments)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_key, line_id, delivery_date))))
    UNION ALL
    SELECT 'targets', * FROM (SELECT metric_date AS row_key, * FROM raw_targets)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_key, line_id, delivery_date))))
)

-- Every delivered field that breaks a field rule, with the first rule it breaks.
-- uses: delivered_fields, typed_customers, typed_orders, typed_payments, typed_targets
WITH typed AS (
    SELECT 'customers' AS table_name, * FROM typed_customers
    UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM typed_orders
    UNION ALL BY NAME SELECT 'payments' AS table_name, * FROM typed_payments
    UNION ALL BY NAME SELECT 'targets' AS table_name, * FROM typed_targets
), readable AS (
    SELECT * FROM (SELECT table_name, line_id, COLUMNS(* EXCLUDE (table_name, line_id))::VARCHAR FROM typed)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, line_id))))
)
SELECT table_name, line_id, delivery_date, column_name, row_key, text,
       CASE
           WHEN text IS NULL THEN 'not_null'
           WHEN value IS NULL THEN 'type'
           WHEN (column_name LIKE '%_id' OR column_name LIKE '%status') AND length(text) > 20 THEN 'length'
           WHEN column_name IN ('segment', 'product_category', 'payment_method') AND length(text) > 30 THEN 'length'
           WHEN column_name = 'region' AND length(text) > 50 THEN 'length'
           WHEN column_name = 'quantity' AND try_cast(value AS DOUBLE) < 1 THEN 'range'
           WHEN (column_name LIKE '%amount' OR column_name LIKE 'target%') AND try_cast(value AS DOUBLE) < 0
               THEN 'range'
           WHEN column_name = 'target_payment_success_rate' AND try_cast(value AS DOUBLE) > 1 THEN 'range'
           WHEN column_name = 'status' AND text NOT IN ('completed', 'pending', 'cancelled') THEN 'allowed_value'
           WHEN column_name = 'payment_status' AND text NOT IN ('success', 'failed', 'pending') THEN 'allowed_value'
       END AS rule
FROM delivered_fields LEFT JOIN readable USING (table_name, line_id, column_name)
WHERE rule IS NOT NULL

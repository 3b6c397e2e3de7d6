WITH labels AS (
    SELECT 'customers' AS table_name, column_name, label
    FROM ledger_customers UNPIVOT (label FOR column_name IN (region, segment))
    UNION ALL
    SELECT 'orders', column_name, label FROM ledger_orders UNPIVOT (label FOR column_name IN (product_category, status))
    UNION ALL
    SELECT 'payments', column_name, label
    FROM ledger_payments UNPIVOT (label FOR column_name IN (payment_method, payment_status))
)
SELECT *, first(label) OVER same_value AS usual_label, first(row_count) OVER same_value AS usual_count
FROM (SELECT *, count(*) AS row_count FROM labels WHERE label != '' GROUP BY ALL)
WINDOW same_value AS (PARTITION BY column_name, lower(trim(label, ' ' || chr(160))) ORDER BY row_count DESC, label)
QUALIFY label != usual_label

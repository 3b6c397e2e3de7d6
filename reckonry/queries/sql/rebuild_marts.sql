-- uses: quality_issues, missing_dates, kpi_target_comparison, revenue_anomalies, regional_revenue, product_revenue, payment_summary
SELECT table_name, row_count, total::DECIMAL(18, 2) AS total
FROM (
    SELECT 'stg_orders' AS table_name, count(*) AS row_count, sum(order_amount) AS total FROM staged_orders
    UNION ALL SELECT 'stg_customers', count(*), NULL FROM staged_customers
    UNION ALL SELECT 'stg_payments', count(*), sum(payment_amount) FROM staged_payments
    UNION ALL SELECT 'stg_daily_kpi_targets', count(*), sum(target_revenue) FROM stage_targets
    UNION ALL SELECT 'quality_issues', count(*), NULL FROM quality_issues
    UNION ALL SELECT 'missing_dates', count(*), NULL FROM missing_dates
    UNION ALL SELECT 'daily_kpis', count(*), sum(net_revenue) FROM daily_kpis
    UNION ALL SELECT 'kpi_target_comparison', count(*), sum(net_revenue) FROM kpi_target_comparison
    UNION ALL SELECT 'anomalies', count(*), sum(net_revenue) FROM revenue_anomalies
    UNION ALL SELECT 'regional_revenue', count(*), sum(revenue) FROM regional_revenue
    UNION ALL SELECT 'product_revenue', count(*), sum(revenue) FROM product_revenue
    UNION ALL SELECT 'payment_summary', count(*), sum(amount) FROM payment_summary
)

-- uses: daily_kpis, stage_targets
SELECT * EXCLUDE (line_id, metric_date), (net_revenue - target_revenue)::DECIMAL(18, 2) AS revenue_variance,
       if(revenue_variance < 0, 'below_target', 'on_target') AS revenue_status
FROM daily_kpis LEFT JOIN stage_targets ON metric_date = order_date

-- uses: daily_kpis
SELECT count(*) AS days, sum(net_revenue)::DECIMAL(18, 2) AS revenue FROM daily_kpis

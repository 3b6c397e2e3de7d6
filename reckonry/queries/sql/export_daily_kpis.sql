-- uses: daily_kpis_by_attempt
FROM daily_kpis_by_attempt

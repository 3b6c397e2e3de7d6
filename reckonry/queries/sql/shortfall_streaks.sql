-- uses: shortfall_evidence
WITH starts AS (
    SELECT metric_date AS start_date FROM shortfall_evidence EXCEPT SELECT metric_date + 1 FROM shortfall_evidence
)
SELECT start_date, max(metric_date) AS end_date, count(*)::INT AS day_count, sum(shortfall)::DECIMAL(18, 2) AS total_shortfall,
       first(metric_date ORDER BY shortfall DESC, metric_date) AS worst_date
FROM shortfall_evidence ASOF JOIN starts ON metric_date >= start_date
GROUP BY ALL

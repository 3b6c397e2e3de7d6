-- uses: shortfall_evidence, sales
WITH dimensions AS (
    SELECT unnest(['region', 'segment', 'product_category']) AS dimension
), entries AS (
    SELECT metric_date, dimension,
           CASE dimension WHEN 'region' THEN region WHEN 'segment' THEN segment ELSE product_category END AS member,
           if(order_date = metric_date, net, 0) AS own, if(order_date < metric_date, net, 0) AS earlier
    FROM shortfall_evidence
    JOIN sales ON metric_date - order_date BETWEEN 0 AND 28
    LEFT JOIN ledger_customers USING (customer_id), dimensions
    UNION ALL
    SELECT metric_date, dimension, NULL, 0, 0 FROM shortfall_evidence, dimensions
), members AS (
    SELECT metric_date, dimension, member, sum(own)::DECIMAL(18, 2) AS revenue, (100 * sum(earlier))::HUGEINT AS recent
    FROM entries
    GROUP BY ALL
), shares AS (
    SELECT *, (100 * target_revenue)::HUGEINT * recent AS part,
           sum(recent) OVER (PARTITION BY dimension, metric_date) AS whole
    FROM members JOIN ledger_targets USING (metric_date)
)
SELECT metric_date, dimension, member, revenue,
       CASE WHEN whole > 0 THEN sign(part) * ((2 * abs(part) + whole) // (2 * whole)) * 0.01
            WHEN member IS NULL THEN target_revenue
            ELSE 0 END::DECIMAL(18, 2) AS expected_revenue,
       (expected_revenue - revenue)::DECIMAL(18, 2) AS shortfall
FROM shares
WHERE revenue != 0 OR expected_revenue != 0

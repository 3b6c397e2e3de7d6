-- uses: sales
WITH months AS (
    SELECT month_start, customer_id, sum(net) AS earned FROM sales GROUP BY ALL
), changes AS (
    SELECT month_start, customer_id, coalesce(earned, 0)::DECIMAL(18, 2) AS revenue,
           coalesce(earned_before, 0)::DECIMAL(18, 2) AS previous_revenue,
           (revenue - previous_revenue)::DECIMAL(18, 2) AS revenue_change
    FROM months
    FULL JOIN (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, customer_id, earned AS earned_before
               FROM months) USING (month_start, customer_id)
    WHERE month_start > (SELECT min(month_start) FROM months) AND month_start <= (SELECT max(month_start) FROM months)
)
SELECT month_start, if(revenue_change > 0, 'gain', 'loss') AS direction,
       (row_number() OVER (PARTITION BY month_start, direction ORDER BY abs(revenue_change) DESC, customer_id))::INT
           AS mover_rank,
       * EXCLUDE (month_start)
FROM changes
WHERE revenue_change != 0
QUALIFY mover_rank <= 10

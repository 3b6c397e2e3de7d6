-- uses: sales
WITH months AS (
    SELECT month_start, product_category, sum(quantity) AS q, sum(order_amount) AS g, sum(discount_amount) AS d
    FROM sales
    GROUP BY ALL
), pairs AS (
    SELECT month_start, product_category, coalesce(COLUMNS('^[qgd]0?$'), 0) AS "\0"
    FROM months
    FULL JOIN (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, product_category, q AS q0, g AS g0, d AS d0
               FROM months) USING (month_start, product_category)
    WHERE month_start > (SELECT min(month_start) FROM months) AND month_start <= (SELECT max(month_start) FROM months)
)
SELECT month_start, product_category, ((g - d) - (g0 - d0))::DECIMAL(18, 2) AS revenue_change,
       if(q0 = 0, g - g0, sign(cents) * sign(q0) * ((2 * abs(cents) + abs(q0)) // (2 * abs(q0))) * 0.01)::DECIMAL(18, 2)
           AS volume_effect,
       (g - g0 - volume_effect)::DECIMAL(18, 2) AS price_effect, (d0 - d)::DECIMAL(18, 2) AS discount_effect
FROM (SELECT *, (q - q0) * (g0 * 100)::HUGEINT AS cents FROM pairs)

-- uses: staged_orders
WITH versions AS (
    SELECT *, order_id IS NOT NULL AND line_id < max(line_id) OVER (PARTITION BY order_id) AS is_surplus
    FROM staged_orders
)
SELECT order_date, count(*) AS order_count, coalesce(sum(net), 0)::DECIMAL(18, 2) AS net_revenue,
       count(*) FILTER (is_surplus) AS surplus_orders,
       coalesce(sum(net) FILTER (is_surplus), 0)::DECIMAL(18, 2) AS surplus_revenue,
       coalesce(sum(net) FILTER (NOT is_surplus), 0)::DECIMAL(18, 2) AS corrected_revenue
FROM versions
WHERE status != 'cancelled'
GROUP BY order_date

-- uses: sales
WITH earned AS (
    SELECT order_date, 'product_category' AS dimension, product_category AS member, net FROM sales
    UNION ALL SELECT order_date, 'region', region, net FROM sales JOIN ledger_customers USING (customer_id)
    UNION ALL SELECT order_date, 'segment', segment, net FROM sales JOIN ledger_customers USING (customer_id)
), every_day AS (
    SELECT unnest((SELECT range(min(order_date), max(order_date) + 1, INTERVAL 1 DAY) FROM sales))::DATE AS order_date, *
    FROM (SELECT DISTINCT dimension, member FROM earned)
), changes AS (
    SELECT order_date, dimension, member, coalesce(sum(net), 0)::DECIMAL(18, 2) AS revenue,
           (revenue - lag(revenue) OVER (PARTITION BY dimension, member ORDER BY order_date))::DECIMAL(18, 2) AS revenue_change
    FROM every_day LEFT JOIN earned USING (order_date, dimension, member)
    GROUP BY order_date, dimension, member
)
SELECT *, if(revenue_change IS NULL, NULL,
             row_number() OVER (PARTITION BY dimension, order_date ORDER BY abs(revenue_change) DESC, member))::INT
              AS driver_rank
FROM changes

-- uses: sales
SELECT grouping(month_start, region, segment, product_category)::INT AS rolled_up,
       month_start, region, segment, product_category, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(discount_amount)::DECIMAL(18, 2) AS discount, sum(net)::DECIMAL(18, 2) AS revenue
FROM sales JOIN ledger_customers USING (customer_id)
GROUP BY CUBE (month_start, region, segment, product_category)
HAVING count(*) > 0

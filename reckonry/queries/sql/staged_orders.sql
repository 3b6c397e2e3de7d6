-- uses: typed_orders
SELECT * REPLACE (lower(trim(product_category, ' ' || chr(160))) AS product_category,
                  lower(trim(status, ' ' || chr(160))) AS status),
       (order_amount - discount_amount)::DECIMAL(18, 2) AS net
FROM typed_orders

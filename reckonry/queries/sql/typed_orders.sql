-- Delivered orders with typed values and untouched text. Empty and unreadable values are null.
SELECT line_id, delivery_date, nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
       if(regexp_full_match(order_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(order_date) >= '0001',
          try_cast(order_date AS DATE), NULL) AS order_date,
       nullif(product_category, '') AS product_category,
       if(regexp_full_match(quantity, ' *[+-]?[0-9]+ *'),
          try_cast(quantity AS INT), NULL) AS quantity,
       if(regexp_full_match(order_amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(round(try_cast(order_amount AS DECIMAL(38, 24)), 2) AS DECIMAL(12, 2)), NULL)
           AS order_amount,
       if(regexp_full_match(discount_amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(round(try_cast(discount_amount AS DECIMAL(38, 24)), 2) AS DECIMAL(12, 2)), NULL)
           AS discount_amount,
       nullif(status, '') AS status
FROM raw_orders

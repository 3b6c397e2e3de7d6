-- Delivered payments with typed values and untouched text. Empty and unreadable values are null.
SELECT line_id, delivery_date, nullif(payment_id, '') AS payment_id, nullif(order_id, '') AS order_id,
       if(regexp_full_match(payment_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(payment_date) >= '0001',
          try_cast(payment_date AS DATE), NULL) AS payment_date,
       nullif(payment_method, '') AS payment_method, nullif(payment_status, '') AS payment_status,
       if(regexp_full_match(payment_amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(round(try_cast(payment_amount AS DECIMAL(38, 24)), 2) AS DECIMAL(12, 2)), NULL)
           AS payment_amount
FROM raw_payments

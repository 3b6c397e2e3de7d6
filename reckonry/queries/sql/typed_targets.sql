-- Delivered targets with typed values. Empty and unreadable values are null.
SELECT line_id, delivery_date,
       if(regexp_full_match(metric_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(metric_date) >= '0001',
          try_cast(metric_date AS DATE), NULL) AS metric_date,
       if(regexp_full_match(target_revenue, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(round(try_cast(target_revenue AS DECIMAL(38, 24)), 2) AS DECIMAL(12, 2)), NULL)
           AS target_revenue,
       if(regexp_full_match(target_payment_success_rate, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(round(try_cast(target_payment_success_rate AS DECIMAL(38, 24)), 4) AS DECIMAL(5, 4)), NULL)
           AS target_payment_success_rate,
       if(regexp_full_match(target_order_count, ' *[+-]?[0-9]+ *'),
          try_cast(target_order_count AS INT), NULL) AS target_order_count
FROM raw_targets

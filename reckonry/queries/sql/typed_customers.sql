-- Delivered customers with typed values and untouched text. Empty and unreadable values are null.
SELECT line_id, delivery_date,
       nullif(customer_id, '') AS customer_id, nullif(region, '') AS region, nullif(segment, '') AS segment,
       if(regexp_full_match(signup_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(signup_date) >= '0001',
          try_cast(signup_date AS DATE), NULL) AS signup_date
FROM raw_customers

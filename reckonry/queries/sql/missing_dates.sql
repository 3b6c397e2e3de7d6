-- uses: date_spine
FROM date_spine EXCEPT SELECT order_date FROM staged_orders

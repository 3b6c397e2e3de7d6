-- uses: valued_orders
FROM valued_orders WHERE is_live

-- uses: typed_customers
SELECT * REPLACE (lower(trim(region, ' ' || chr(160))) AS region, lower(trim(segment, ' ' || chr(160))) AS segment)
FROM typed_customers

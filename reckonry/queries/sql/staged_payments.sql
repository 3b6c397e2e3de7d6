-- uses: typed_payments
SELECT * REPLACE (lower(trim(payment_method, ' ' || chr(160))) AS payment_method,
                  lower(trim(payment_status, ' ' || chr(160))) AS payment_status)
FROM typed_payments

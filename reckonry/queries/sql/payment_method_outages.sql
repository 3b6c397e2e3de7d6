WITH days AS (
    SELECT payment_method, payment_date, count(*) AS made, count(*) FILTER (payment_status = 'success') AS good
    FROM ledger_payments
    GROUP BY ALL
), compared AS (
    SELECT day.*, sum(earlier.made)::BIGINT AS made_before, sum(earlier.good)::BIGINT AS good_before
    FROM days AS day JOIN days AS earlier USING (payment_method)
    WHERE day.payment_date - earlier.payment_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT payment_method, payment_date, made AS payments, (round(10000 * good / made) / 100)::DECIMAL(5, 2) AS success_rate,
       made_before AS baseline_payments,
       (round(10000 * good_before / made_before) / 100)::DECIMAL(5, 2) AS baseline_rate
FROM compared
WHERE made >= 5 AND made_before >= 5 AND 100 * good * made_before < 80 * good_before * made

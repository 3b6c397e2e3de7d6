SELECT payment_method, last_date, count(*) AS payments,
       (round(10000 * count(*) FILTER (payment_status = 'success') / count(*)) / 100)::DECIMAL(5, 2)
           AS success_rate,
       coalesce(success_rate < 100 * target_payment_success_rate, false) AS below_target
FROM (SELECT *, payment_date + unnest(range(7))::INT AS last_date FROM ledger_payments)
LEFT JOIN ledger_targets ON metric_date = last_date
GROUP BY payment_method, last_date, target_payment_success_rate

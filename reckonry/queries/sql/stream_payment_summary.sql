-- uses: payment_summary
FROM payment_summary

-- uses: period_measures
FROM period_measures WHERE grain != 'day'

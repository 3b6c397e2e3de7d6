-- uses: staged_customers
WITH delivered AS (
    FROM staged_customers
    WHERE customer_id IS NOT NULL AND region IS NOT NULL AND segment IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id, delivery_date)
), openings AS (
    FROM delivered
    QUALIFY [region, segment] IS DISTINCT FROM lag([region, segment]) OVER (PARTITION BY customer_id ORDER BY delivery_date)
)
SELECT customer_id, (row_number() OVER versions)::INT AS version_no, region, segment, delivery_date AS valid_from,
       lead(delivery_date) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY customer_id ORDER BY delivery_date)

-- uses: delivered_fields
WITH commonest AS (
    SELECT table_name, delivery_date, column_name, text AS top_value, count(*) AS top_count
    FROM delivered_fields
    WHERE text IS NOT NULL
    GROUP BY table_name, delivery_date, column_name, text
    QUALIFY row_number() OVER (PARTITION BY table_name, delivery_date, column_name ORDER BY top_count DESC, text) = 1
)
SELECT table_name, delivery_date, column_name, count(*) AS row_count, count(*) - count(text) AS missing_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length,
       top_value, coalesce(top_count, 0) AS top_count
FROM delivered_fields LEFT JOIN commonest USING (table_name, delivery_date, column_name)
GROUP BY ALL

-- uses: delivered_fields
SELECT table_name, row_key, count(*) AS row_count, count(DISTINCT content) AS version_count,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (SELECT table_name, row_key, line_id, list(text ORDER BY column_name) AS content FROM delivered_fields GROUP BY ALL)
WHERE row_key IS NOT NULL
GROUP BY ALL
HAVING row_count > 1

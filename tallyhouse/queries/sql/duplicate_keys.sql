-- uses: source_rows
SELECT source, record_key, count(*) AS copies, count(DISTINCT content) AS versions,
       count(DISTINCT delivered_at) AS deliveries
FROM source_rows
WHERE in_bronze AND missing = ''
GROUP BY ALL
HAVING copies > 1

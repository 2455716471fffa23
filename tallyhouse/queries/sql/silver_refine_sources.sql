-- uses: source_names, source_rows
SELECT source,
       count(*) FILTER (in_bronze) AS bronze_rows,
       count(DISTINCT record_key) FILTER (in_bronze AND missing = '') AS silver_rows,
       count(*) FILTER (in_bronze AND missing <> '') AS quarantined,
       count(DISTINCT record_key) FILTER (missing = '') AS table_rows
FROM source_names LEFT JOIN source_rows USING (source)
GROUP BY ALL

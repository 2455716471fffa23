-- uses: source_names, source_rows
SELECT source, load_type,
       count(*) FILTER (in_last) AS "rows",
       count(*) FILTER (in_bronze) AS bronze_rows
FROM source_names LEFT JOIN source_rows USING (source)
GROUP BY ALL

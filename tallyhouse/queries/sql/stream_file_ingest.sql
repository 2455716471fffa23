-- uses: typed_payment_lines, csv_files_to_silver
SELECT _source_file, count(*) AS bronze_rows, count(*) FILTER (missing <> '') AS quarantined,
       (SELECT count(*) FROM csv_files_to_silver AS s WHERE s._source_file = b._source_file)
           AS silver_rows
FROM typed_payment_lines AS b
GROUP BY _source_file

-- uses: payment_lines
SELECT column_name,
       count(*) FILTER (filled) AS filled_rows,
       (SELECT count(*) FROM payment_lines WHERE line_number > 1) - filled_rows AS null_rows,
       min(delivered_at) FILTER (filled) AS first_filled_at
FROM (
    SELECT unnest(header) AS column_name, delivered_at,
           line_number > 1 AND unnest(fields) IS NOT NULL AS filled
    FROM payment_lines
)
WHERE column_name IS NOT NULL
GROUP BY column_name

-- The fields of each line that is not blank, beside its file's header. Line 1 is the header.
WITH files AS (
    SELECT file_id, delivered_at,
           [
               [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
                FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)]
               FOR line IN regexp_split_to_array(content, '\r?\n') IF trim(line, ' ') <> ''
           ] AS lines
    FROM payment_files
)
SELECT file_id, delivered_at, [lower(name) FOR name IN lines[1]] AS header,
       unnest(lines) AS fields, generate_subscripts(lines, 1) AS line_number
FROM files

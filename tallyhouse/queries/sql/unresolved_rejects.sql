-- uses: source_rows
SELECT source, record_key, count(*) FILTER (missing <> '') AS rejected_rows,
       max(delivered_at) AS last_rejected_at,
       max(delivered_at) FILTER (missing = '') AS last_valid_at
FROM (
    SELECT *, delivered_at = max(delivered_at) OVER (PARTITION BY source, record_key) AS is_newest
    FROM source_rows
    WHERE record_key IS NOT NULL
)
GROUP BY source, record_key
HAVING NOT bool_or(is_newest AND missing = '')

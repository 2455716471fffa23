-- uses: source_rows
SELECT source, record_key,
       max(delivered_at) FILTER (missing = '') AS last_confirmed_at,
       if(bool_or(in_last), 'rejected', 'absent') AS reason
FROM source_rows
WHERE source <> 'transactions'
GROUP BY source, record_key
HAVING bool_or(missing = '') AND NOT bool_or(in_last AND missing = '')

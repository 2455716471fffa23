-- uses: orphan_rows, source_rows
WITH missing_ids AS (
    SELECT if(source = 'transactions', 'accounts', 'customers') AS parent, missing_id,
           count(*) AS orphans
    FROM orphan_rows
    GROUP BY ALL
),
explained AS (
    SELECT *,
           EXISTS (FROM source_rows WHERE source = parent AND record_key = missing_id) AS was_sent,
           (SELECT min(record_key)
            FROM source_rows
            WHERE source = parent AND missing = ''
              AND upper(trim(record_key, ' ')) = upper(trim(missing_id, ' '))) AS suggested_id
    FROM missing_ids
)
SELECT parent AS source, missing_id, orphans,
       CASE WHEN was_sent THEN 'quarantined'
            WHEN suggested_id IS NULL THEN 'never delivered'
            ELSE 'misspelt' END AS cause,
       suggested_id
FROM explained

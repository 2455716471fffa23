-- uses: typed_customers
SELECT * EXCLUDE (delivered_at, missing), 'core_banking' AS _source_system,
       delivered_at AS _ingest_ts, 'missing: ' || missing AS _reject_reason
FROM typed_customers
WHERE missing <> '' AND delivered_at = (SELECT max(delivered_at) FROM raw_customers)

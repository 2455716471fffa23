-- uses: typed_transactions
SELECT * EXCLUDE (delivered_at, missing), 'payments' AS _source_system,
       delivered_at AS _ingest_ts, 'missing: ' || missing AS _reject_reason
FROM typed_transactions
WHERE missing <> ''

-- uses: delivered_transactions
SELECT * EXCLUDE (delivered_at), 'payments' AS _source_system, delivered_at AS _ingest_ts
FROM delivered_transactions
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY txn_id)

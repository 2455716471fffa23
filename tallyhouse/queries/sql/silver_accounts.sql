-- uses: delivered_accounts
SELECT * EXCLUDE (delivered_at), 'core_banking' AS _source_system, delivered_at AS _ingest_ts
FROM delivered_accounts
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY account_id)

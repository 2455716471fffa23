SELECT nullif(COLUMNS(* EXCLUDE (delivered_at)), ''),
       'core_banking' AS _source_system, delivered_at AS _ingest_ts
FROM raw_accounts
WHERE delivered_at = (SELECT max(delivered_at) FROM raw_accounts)

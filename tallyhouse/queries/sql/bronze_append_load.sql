SELECT nullif(COLUMNS(* EXCLUDE (delivered_at)), ''),
       'payments' AS _source_system, delivered_at AS _ingest_ts
FROM raw_transactions

-- uses: silver_transactions
SELECT * EXCLUDE (_source_system, _ingest_ts)
FROM silver_transactions
QUALIFY status = 'posted' AND txn_ts + INTERVAL 90 DAY >= max(txn_ts) OVER ()

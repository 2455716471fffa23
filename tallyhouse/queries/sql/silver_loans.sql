-- uses: delivered_loans
SELECT * EXCLUDE (delivered_at), 'lending' AS _source_system, delivered_at AS _ingest_ts
FROM delivered_loans
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY loan_id)

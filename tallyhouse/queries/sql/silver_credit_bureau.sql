-- uses: delivered_credit_bureau
SELECT * EXCLUDE (delivered_at), 'credit_bureau' AS _source_system, delivered_at AS _ingest_ts
FROM delivered_credit_bureau
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY customer_id, report_date)

-- uses: delivered_customers
SELECT * EXCLUDE (delivered_at), 'core_banking' AS _source_system, delivered_at AS _ingest_ts
FROM delivered_customers
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY customer_id)

-- uses: silver_transactions, delivered_transactions
SELECT s.* EXCLUDE (_source_system),
       CASE WHEN _ingest_ts < (SELECT max(delivered_at) FROM raw_transactions) THEN 'kept'
            WHEN deliveries > 1 THEN 'updated'
            ELSE 'inserted' END AS action
FROM silver_transactions AS s
JOIN (SELECT txn_id, count(*) AS deliveries FROM delivered_transactions GROUP BY ALL) USING (txn_id)

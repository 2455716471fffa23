-- uses: silver_transactions, silver_credit_bureau
SELECT 'transactions' AS source, txn_id AS record_key, 'amount' AS column_name, amount AS value,
       _ingest_ts
FROM silver_transactions
WHERE amount < 0
UNION ALL
SELECT 'credit_bureau', customer_id || '|' || report_date, 'credit_score', credit_score, _ingest_ts
FROM silver_credit_bureau
WHERE credit_score < 300 OR credit_score > 850

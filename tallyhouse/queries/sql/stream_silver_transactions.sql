-- uses: silver_transactions
SELECT * EXCLUDE (_source_system) FROM silver_transactions

-- uses: silver_transactions, silver_accounts
SELECT txn_id, account_id, customer_id, account_type, txn_ts, amount, txn_type, channel, t.status
FROM silver_transactions AS t JOIN silver_accounts USING (account_id)

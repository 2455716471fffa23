-- uses: recent_posted_transactions, silver_accounts
SELECT customer_id, count(*) AS txn_count_90d,
       coalesce(sum(amount) FILTER (txn_type = 'debit'), 0)::DECIMAL(28, 2) AS spend_90d,
       max(txn_ts) AS last_txn_ts
FROM recent_posted_transactions JOIN silver_accounts USING (account_id)
GROUP BY customer_id

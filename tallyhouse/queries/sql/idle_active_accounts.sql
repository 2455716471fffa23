-- uses: silver_accounts, silver_transactions, recent_posted_transactions
SELECT account_id, customer_id, open_date, balance, last_posted_ts,
       ((SELECT max(txn_ts) FROM silver_transactions)::DATE - last_posted_ts::DATE)::INTEGER
           AS idle_days
FROM silver_accounts
ANTI JOIN recent_posted_transactions USING (account_id)
LEFT JOIN (
    SELECT account_id, max(txn_ts) AS last_posted_ts
    FROM silver_transactions WHERE status = 'posted' GROUP BY ALL
) USING (account_id)
WHERE status = 'Active'

-- uses: recent_posted_transactions, silver_accounts, silver_customers
SELECT segment, merchant_category, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(28, 2) AS spend
FROM recent_posted_transactions
JOIN silver_accounts USING (account_id)
JOIN silver_customers USING (customer_id)
WHERE txn_type = 'debit'
GROUP BY ALL

-- uses: silver_customers, silver_accounts, silver_transactions, silver_loans, silver_credit_bureau
SELECT 'accounts' AS source, account_id AS record_key, customer_id AS missing_id
FROM silver_accounts ANTI JOIN silver_customers USING (customer_id)
UNION ALL
SELECT 'loans', loan_id, customer_id
FROM silver_loans ANTI JOIN silver_customers USING (customer_id)
UNION ALL
SELECT 'credit_bureau', customer_id || '|' || report_date, customer_id
FROM silver_credit_bureau ANTI JOIN silver_customers USING (customer_id)
UNION ALL
SELECT 'transactions', txn_id, account_id
FROM silver_transactions ANTI JOIN silver_accounts USING (account_id)

-- uses: typed_customers, typed_accounts, typed_transactions, typed_loans, typed_credit_bureau
-- Every raw row of every source, and whether it is in the last delivery and in bronze.
SELECT *, in_last OR source = 'transactions' AS in_bronze
FROM (
    SELECT *, delivered_at = max(delivered_at) OVER (PARTITION BY source) AS in_last
    FROM (
        SELECT 'customers' AS source, customer_id AS record_key, delivered_at, missing,
               to_json((first_name, last_name, email, state, signup_date, segment)) AS content
        FROM typed_customers
        UNION ALL
        SELECT 'accounts', account_id, delivered_at, missing,
               to_json((customer_id, account_type, open_date, status, balance))
        FROM typed_accounts
        UNION ALL
        SELECT 'transactions', txn_id, delivered_at, missing,
               to_json((account_id, txn_ts, amount, txn_type, channel, merchant_category, status))
        FROM typed_transactions
        UNION ALL
        SELECT 'loans', loan_id, delivered_at, missing,
               to_json((customer_id, product, principal, interest_rate, origination_date,
                        term_months, outstanding_balance, days_past_due))
        FROM typed_loans
        UNION ALL
        SELECT 'credit_bureau', customer_id || '|' || report_date, delivered_at, missing,
               to_json((credit_score, total_debt, delinquencies_24m))
        FROM typed_credit_bureau
    )
)

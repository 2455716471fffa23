-- uses: customer_360, daily_transactions, loan_portfolio_risk
-- uses: silver_customers, silver_accounts, silver_transactions, silver_loans
SELECT measure,
       coalesce(s, 0)::DECIMAL(38, 2) AS silver_value,
       coalesce(g, 0)::DECIMAL(38, 2) AS gold_value,
       silver_value - gold_value AS difference
FROM (VALUES
    ('customers', (SELECT count(*) FROM silver_customers), (SELECT count(*) FROM customer_360)),
    ('deposits',
        (SELECT sum(balance) FROM silver_accounts),
        (SELECT sum(total_balance) FROM customer_360)),
    ('customer_loans',
        (SELECT sum(outstanding_balance) FROM silver_loans),
        (SELECT sum(loan_outstanding) FROM customer_360)),
    ('transactions',
        (SELECT count(*) FROM silver_transactions),
        (SELECT sum(txn_count)::BIGINT FROM daily_transactions)),
    ('posted_amount',
        (SELECT sum(amount) FROM silver_transactions WHERE status = 'posted'),
        (SELECT sum(posted_amount) FROM daily_transactions)),
    ('loans',
        (SELECT count(*) FROM silver_loans),
        (SELECT sum(loans)::BIGINT FROM loan_portfolio_risk)),
    ('loan_book',
        (SELECT sum(outstanding_balance) FROM silver_loans),
        (SELECT sum(outstanding_balance) FROM loan_portfolio_risk))
) AS pairs (measure, s, g)

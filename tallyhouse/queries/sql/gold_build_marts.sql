-- uses: customer_360, daily_transactions, loan_portfolio_risk
SELECT 'customer_360' AS mart, count(*) AS "rows", coalesce(sum(total_balance), 0) AS total
FROM customer_360
UNION ALL
SELECT 'daily_transactions', count(*), coalesce(sum(posted_amount), 0) FROM daily_transactions
UNION ALL
SELECT 'loan_portfolio_risk', count(*), coalesce(sum(outstanding_balance), 0)
FROM loan_portfolio_risk

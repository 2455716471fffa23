-- uses: loan_portfolio_risk
SELECT * EXCLUDE (principal, avg_interest_rate) FROM loan_portfolio_risk ORDER BY ALL NULLS FIRST

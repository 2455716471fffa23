-- uses: customer_360, delinquent_share, high_risk_customers, monthly_spend
SELECT (SELECT coalesce(sum(total_balance), 0) FROM customer_360) AS deposits,
       (SELECT coalesce(sum(loan_book), 0) FROM delinquent_share) AS loan_book,
       (SELECT coalesce(sum(delinquent_balance), 0) FROM delinquent_share) AS delinquent_balance,
       (SELECT count(*) FROM high_risk_customers) AS high_risk_customers,
       (SELECT coalesce(sum(spend), 0) FROM monthly_spend) AS spend

-- uses: silver_loans
SELECT product, sum(outstanding_balance) AS loan_book FROM silver_loans GROUP BY ALL

-- uses: silver_loans
SELECT customer_id, count(*) AS loans,
       coalesce(sum(outstanding_balance), 0)::DECIMAL(28, 2) AS loan_outstanding,
       max(days_past_due) AS max_days_past_due
FROM silver_loans
GROUP BY customer_id

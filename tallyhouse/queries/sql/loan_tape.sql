-- uses: bucketed_loans, latest_credit_report
SELECT loan_id, customer_id, product, principal, interest_rate, origination_date, term_months,
       outstanding_balance, days_past_due, delinquency_bucket, report_date, credit_score
FROM bucketed_loans LEFT JOIN latest_credit_report USING (customer_id)
WHERE is_current

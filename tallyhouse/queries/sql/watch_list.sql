-- uses: high_risk_customers
SELECT * EXCLUDE (state, max_days_past_due), max_days_past_due
FROM high_risk_customers
ORDER BY loan_outstanding DESC, customer_id
LIMIT 20

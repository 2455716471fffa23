-- uses: customer_360
SELECT customer_id, first_name, last_name, state, segment, credit_score, max_days_past_due,
       loan_outstanding
FROM customer_360
WHERE risk_tier = 'High'

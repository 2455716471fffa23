-- uses: customer_360
SELECT customer_id, credit_score, max_days_past_due, risk_tier FROM customer_360

-- uses: silver_credit_bureau
SELECT customer_id, report_date, credit_score, total_debt, delinquencies_24m
FROM silver_credit_bureau
QUALIFY report_date = max(report_date) OVER (PARTITION BY customer_id)

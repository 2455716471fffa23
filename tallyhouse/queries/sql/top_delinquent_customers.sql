-- uses: customer_360
SELECT customer_id, first_name, last_name, segment, loan_outstanding, max_days_past_due
FROM customer_360
WHERE max_days_past_due >= 90
ORDER BY loan_outstanding DESC, customer_id
LIMIT 10

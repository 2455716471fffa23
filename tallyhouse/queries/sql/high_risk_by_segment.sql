-- uses: customer_360
SELECT segment, count(*) FILTER (risk_tier = 'High') AS high_risk_customers
FROM customer_360
GROUP BY ALL

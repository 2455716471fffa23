-- uses: past_customers
SELECT as_of, count(customer_id) AS customers, sum(held) AS total_deposits, sum(owed) AS loan_book,
       (((200000 * count(*) FILTER (tier = 'High') + customers) // nullif(2 * customers, 0) + 50)
           // 100 * 0.1)::DECIMAL(16, 1) AS high_risk_pct
FROM (SELECT DISTINCT delivered_at AS as_of FROM raw_customers)
LEFT JOIN past_customers USING (as_of)
GROUP BY as_of

-- uses: customer_360
SELECT n AS customers, held AS total_deposits, owed AS loan_book,
       (((200000 * risky + n) // nullif(2 * n, 0) + 50) // 100 * 0.1)::DECIMAL(16, 1)
           AS high_risk_pct
FROM (
    SELECT count(*) AS n, count(*) FILTER (risk_tier = 'High') AS risky,
           sum(total_balance) AS held, sum(loan_outstanding) AS owed
    FROM customer_360
)

-- uses: customer_360
SELECT segment, sum(total_balance) AS deposits
FROM customer_360
WHERE segment IS NOT NULL
GROUP BY ALL
ORDER BY deposits DESC, segment
LIMIT 1

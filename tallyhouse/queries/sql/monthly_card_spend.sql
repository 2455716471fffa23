-- uses: monthly_spend
SELECT month::DATE AS month, spend
FROM monthly_spend
WHERE channel = 'card' AND year(month) = 2025
ORDER BY month

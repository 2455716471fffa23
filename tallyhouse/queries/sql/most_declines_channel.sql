-- uses: silver_transactions
SELECT channel, count(*) FILTER (status = 'declined') AS declines
FROM silver_transactions
WHERE channel IS NOT NULL
GROUP BY ALL
ORDER BY declines DESC, channel
LIMIT 1

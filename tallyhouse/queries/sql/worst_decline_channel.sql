-- uses: daily_transactions
SELECT year, channel, n::BIGINT AS transactions,
       ((hundredths + 5 * n) // (10 * n) * 0.1)::DECIMAL(16, 1) AS decline_rate_pct
FROM (
    SELECT year(txn_date)::INTEGER AS year, channel, sum(txn_count) AS n,
           sum((100 * decline_rate_pct)::BIGINT * txn_count) AS hundredths
    FROM daily_transactions
    WHERE channel IS NOT NULL
      AND year(txn_date) = (SELECT year(max(txn_date)) FROM daily_transactions)
    GROUP BY ALL
)
ORDER BY hundredths / n DESC, channel
LIMIT 1

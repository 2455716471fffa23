-- uses: daily_transactions
SELECT channel, n::BIGINT AS transactions,
       (((20000 * hundredths + n) // (2 * n) + 5000) // 10000 * 0.01)::DECIMAL(17, 2)
           AS decline_rate_pct
FROM (
    SELECT channel, sum(txn_count) AS n,
           sum((100 * decline_rate_pct)::BIGINT * txn_count) AS hundredths
    FROM daily_transactions
    GROUP BY ALL
)
ORDER BY 3 DESC, channel NULLS FIRST

-- uses: daily_transactions, delivered_transactions
SELECT *, txn_date IN (
    SELECT txn_ts::DATE
    FROM delivered_transactions
    QUALIFY (SELECT max(delivered_at) FROM raw_transactions)
        IN (delivered_at, lead(delivered_at) OVER (PARTITION BY txn_id ORDER BY delivered_at))
) AS refreshed
FROM daily_transactions

-- uses: typed_transactions
SELECT account_id, date_trunc('hour', txn_ts) AS hour_start, count(DISTINCT txn_id) AS declines,
       min(txn_ts) AS first_ts, max(txn_ts) AS last_ts
FROM typed_transactions
WHERE missing = '' AND status = 'declined'
GROUP BY ALL
HAVING declines >= 3

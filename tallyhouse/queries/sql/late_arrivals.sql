-- uses: delivered_transactions
WITH marks AS (
    SELECT delivered_at,
           (SELECT max(txn_ts) FROM delivered_transactions AS earlier
            WHERE earlier.delivered_at < loads.delivered_at) AS mark
    FROM (SELECT DISTINCT delivered_at FROM raw_transactions) AS loads
),
arrivals AS (
    SELECT delivered_at, txn_ts, row_number() OVER versions = 1 AS is_new,
           (account_id, txn_ts, amount, txn_type, channel, merchant_category, status)
               IS NOT DISTINCT FROM
               lag((account_id, txn_ts, amount, txn_type, channel, merchant_category, status))
                   OVER versions AS is_same
    FROM delivered_transactions
    WINDOW versions AS (PARTITION BY txn_id ORDER BY delivered_at)
)
SELECT delivered_at,
       count(*) FILTER (is_new) AS new_txns,
       count(*) FILTER (is_same) AS resent_txns,
       count(*) FILTER (NOT is_new AND NOT is_same) AS corrected_txns,
       count(*) FILTER (is_new AND txn_ts < mark) AS late_txns,
       (max(mark::DATE - txn_ts::DATE) FILTER (is_new AND txn_ts < mark))::INTEGER AS max_days_late
FROM marks LEFT JOIN arrivals USING (delivered_at)
GROUP BY delivered_at

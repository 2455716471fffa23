-- uses: silver_transactions
-- Means and rates are rounded in integers, because DuckDB divides decimals as doubles.
SELECT txn_date, channel, txn_type, n AS txn_count, (cents * 0.01)::DECIMAL(28, 2) AS posted_amount,
       (sign(cents) * ((20000 * abs(cents) + posted) // nullif(2 * posted, 0)) * 0.000001)
           ::DECIMAL(22, 6) AS avg_ticket,
       (((200000 * declined + n) // (2 * n) + 5) // 10 * 0.01)::DECIMAL(17, 2) AS decline_rate_pct
FROM (
    SELECT txn_ts::DATE AS txn_date, channel, txn_type, count(*) AS n,
           count(*) FILTER (status = 'posted') AS posted,
           count(*) FILTER (status = 'declined') AS declined,
           (100 * coalesce(sum(amount) FILTER (status = 'posted'), 0))::HUGEINT AS cents
    FROM silver_transactions
    GROUP BY ALL
)

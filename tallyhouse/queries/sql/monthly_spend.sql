-- uses: silver_transactions
SELECT date_trunc('month', txn_ts)::TIMESTAMP AS month, channel,
       coalesce(sum(amount) FILTER (status = 'posted'), 0) AS spend
FROM silver_transactions
WHERE txn_type = 'debit'
GROUP BY ALL
ORDER BY ALL NULLS FIRST

-- uses: silver_transactions
SELECT *, (money_in - money_out)::DECIMAL(38, 2) AS net_flow,
       sum(money_in - money_out) OVER (PARTITION BY account_id ORDER BY month) AS cumulative_net
FROM (
    SELECT account_id, date_trunc('month', txn_ts)::DATE AS month, count(*) AS transactions,
           sum(if(txn_type = 'credit', amount, 0))::DECIMAL(28, 2) AS money_in,
           sum(if(txn_type = 'debit', amount, 0))::DECIMAL(28, 2) AS money_out
    FROM silver_transactions
    WHERE status = 'posted' AND txn_type IN ('credit', 'debit')
    GROUP BY ALL
)

-- uses: delivered_accounts, silver_transactions
WITH periods AS (
    SELECT account_id, delivered_at AS from_ts, lead(delivered_at) OVER loads AS to_ts,
           balance AS opening_balance, lead(balance) OVER loads AS closing_balance
    FROM delivered_accounts
    WHERE balance IS NOT NULL
    WINDOW loads AS (PARTITION BY account_id ORDER BY delivered_at)
    QUALIFY to_ts IS NOT NULL
),
flows AS (
    SELECT p.*, count(t.txn_id) AS transactions,
           coalesce(sum(if(t.txn_type = 'credit', t.amount, -t.amount)), 0) AS net_flow
    FROM periods p
    LEFT JOIN silver_transactions t
        ON t.account_id = p.account_id AND t.txn_ts >= p.from_ts AND t.txn_ts < p.to_ts
       AND t.status = 'posted' AND t.txn_type IN ('credit', 'debit')
    GROUP BY ALL
)
SELECT *, closing_balance::DECIMAL(38, 2) - opening_balance - net_flow AS unexplained FROM flows

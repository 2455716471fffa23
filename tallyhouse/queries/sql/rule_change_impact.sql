-- uses: typed_transactions, silver_transactions
WITH tidied AS (
    SELECT *
    FROM (
        SELECT * REPLACE (
            upper(trim(txn_id, ' ')) AS txn_id, upper(trim(account_id, ' ')) AS account_id,
            lower(trim(txn_type, ' ')) AS txn_type, lower(trim(channel, ' ')) AS channel,
            lower(trim(status, ' ')) AS status
        )
        FROM typed_transactions
        WHERE missing = ''
    )
    QUALIFY row_number() OVER (
        PARTITION BY txn_id
        ORDER BY delivered_at DESC, txn_ts DESC, account_id DESC, amount DESC, txn_type DESC,
                 channel DESC, merchant_category DESC, status DESC
    ) = 1
)
SELECT txn_id AS record_key, 'changed' AS change,
       concat_ws(',', if(a.account_id <> b.account_id, 'account_id', NULL),
                      if(a.txn_ts <> b.txn_ts, 'txn_ts', NULL),
                      if(a.amount <> b.amount, 'amount', NULL),
                      if(a.txn_type IS DISTINCT FROM b.txn_type, 'txn_type', NULL),
                      if(a.channel IS DISTINCT FROM b.channel, 'channel', NULL),
                      if(a.merchant_category IS DISTINCT FROM b.merchant_category,
                         'merchant_category', NULL),
                      if(a.status IS DISTINCT FROM b.status, 'status', NULL)) AS changed_columns
FROM silver_transactions AS a JOIN tidied AS b USING (txn_id)
WHERE changed_columns <> ''
UNION ALL
SELECT txn_id, 'added', NULL FROM tidied ANTI JOIN silver_transactions USING (txn_id)
UNION ALL
SELECT txn_id, 'removed', NULL FROM silver_transactions ANTI JOIN tidied USING (txn_id)

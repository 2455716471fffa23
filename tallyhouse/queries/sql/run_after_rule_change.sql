-- uses: typed_transactions, delivered_transactions
WITH retyped AS (
    SELECT * REPLACE (
        lower(trim(txn_type, ' ')) AS txn_type,
        lower(trim(channel, ' ')) AS channel,
        lower(trim(status, ' ')) AS status,
        concat_ws(',', nullif(missing, ''), if(status IS NULL, 'status', NULL)) AS missing
    )
    FROM typed_transactions
),
stored AS (
    FROM (
        SELECT * EXCLUDE (missing), TRUE AS is_retyped FROM retyped WHERE missing = ''
        UNION ALL
        SELECT *, FALSE FROM delivered_transactions
        WHERE delivered_at < (SELECT max(delivered_at) FROM raw_transactions)
    )
    QUALIFY row_number() OVER (
        PARTITION BY txn_id
        ORDER BY is_retyped DESC, delivered_at DESC, txn_ts DESC, account_id DESC, amount DESC,
                 txn_type DESC, channel DESC, merchant_category DESC, status DESC
    ) = 1
)
SELECT 'silver' AS stored_in, * EXCLUDE (delivered_at, is_retyped),
       delivered_at AS _ingest_ts, NULL::VARCHAR AS _reject_reason
FROM stored
UNION ALL
SELECT 'quarantine', * EXCLUDE (missing), 'missing: ' || missing FROM retyped WHERE missing <> ''

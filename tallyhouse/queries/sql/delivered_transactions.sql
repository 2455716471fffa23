-- uses: typed_transactions
-- The one valid row that each delivery has for a key.
SELECT * EXCLUDE (missing)
FROM typed_transactions
WHERE missing = ''
QUALIFY row_number() OVER (
    PARTITION BY txn_id, delivered_at
    ORDER BY txn_ts DESC, account_id DESC, amount DESC, txn_type DESC, channel DESC,
             merchant_category DESC, status DESC
) = 1

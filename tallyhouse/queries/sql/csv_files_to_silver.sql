-- uses: typed_payment_lines
SELECT * EXCLUDE (missing)
FROM typed_payment_lines
WHERE missing = ''
QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY _ingest_ts DESC, txn_ts DESC, account_id DESC, amount DESC, txn_type DESC,
             channel DESC, merchant_category DESC, status DESC, _source_file DESC
) = 1

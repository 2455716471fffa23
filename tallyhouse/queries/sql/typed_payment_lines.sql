-- uses: bronze_csv_scan
SELECT *,
       concat_ws(',', if(txn_id IS NULL, 'txn_id', NULL),
                      if(account_id IS NULL, 'account_id', NULL),
                      if(txn_ts IS NULL, 'txn_ts', NULL),
                      if(amount IS NULL, 'amount', NULL)) AS missing
FROM (
    SELECT CASE WHEN trim(txn_id, ' ') <> '' THEN txn_id END AS txn_id,
           CASE WHEN trim(account_id, ' ') <> '' THEN account_id END AS account_id,
           if(regexp_matches(txn_ts, ':.*[+-]'),
              try_cast(txn_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
              try_cast(txn_ts AS TIMESTAMP)) AS txn_ts,
           try_cast(amount AS DECIMAL(18, 2)) AS amount,
           CASE WHEN trim(txn_type, ' ') <> '' THEN txn_type END AS txn_type,
           CASE WHEN trim(channel, ' ') <> '' THEN channel END AS channel,
           CASE WHEN trim(merchant_category, ' ') <> '' THEN merchant_category END
               AS merchant_category,
           CASE WHEN trim(status, ' ') <> '' THEN status END AS status,
           _source_file, _ingest_ts
    FROM bronze_csv_scan
)

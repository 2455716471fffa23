-- uses: bronze_append_load, delivered_transactions
WITH latest AS (SELECT max(delivered_at) AS moment FROM raw_transactions),
cut_off AS (
    SELECT max(txn_ts) - INTERVAL 3 DAY AS moment
    FROM (
        SELECT arg_max(txn_ts, delivered_at) AS txn_ts
        FROM delivered_transactions
        WHERE delivered_at < (FROM latest)
        GROUP BY txn_id
    )
)
SELECT * EXCLUDE (_source_system)
FROM bronze_append_load
WHERE _ingest_ts = (FROM latest)
  AND (if(regexp_matches(txn_ts, ':.*[+-]'),
          try_cast(txn_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
          try_cast(txn_ts AS TIMESTAMP)) < (FROM cut_off)) IS NOT TRUE

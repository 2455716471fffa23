-- uses: typed_transactions, silver_transactions
SELECT delivered_at,
       count(*) AS bronze_rows,
       count(*) FILTER (missing <> '') AS quarantined,
       (SELECT count(*) FROM silver_transactions WHERE _ingest_ts = delivered_at) AS silver_rows,
       (SELECT coalesce(sum(s.amount), 0) FROM silver_transactions AS s
        WHERE _ingest_ts = delivered_at)::DECIMAL(28, 2) AS silver_amount
FROM typed_transactions
GROUP BY delivered_at

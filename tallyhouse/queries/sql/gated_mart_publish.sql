-- uses: kpi_backfill, past_customers, delivered_accounts, delivered_transactions
-- uses: delivered_credit_bureau
-- Of the six checks, only these three can fail on correctly built tables.
WITH runs AS (SELECT as_of FROM kpi_backfill),
failures AS (
    SELECT DISTINCT as_of
    FROM (
        FROM runs JOIN delivered_accounts ON delivered_at <= as_of
        QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY as_of, account_id)
    ) ANTI JOIN past_customers USING (as_of, customer_id)
    UNION ALL
    SELECT DISTINCT as_of
    FROM runs JOIN delivered_transactions ON delivered_at <= as_of
    QUALIFY amount < 0 AND delivered_at = max(delivered_at) OVER (PARTITION BY as_of, txn_id)
    UNION ALL
    SELECT DISTINCT as_of
    FROM runs JOIN delivered_credit_bureau ON delivered_at <= as_of
    QUALIFY (credit_score < 300 OR credit_score > 850)
        AND delivered_at = max(delivered_at) OVER (PARTITION BY as_of, customer_id, report_date)
),
verdicts AS (
    SELECT *, failed_checks = 0 AS published,
           max(run_ts) FILTER (failed_checks = 0) OVER (ORDER BY run_ts) AS current_run_ts
    FROM (
        SELECT runs.as_of AS run_ts, count(failures.as_of)::INTEGER AS failed_checks
        FROM runs LEFT JOIN failures ON failures.as_of = runs.as_of
        GROUP BY ALL
    )
)
SELECT verdicts.*, customers AS current_customers,
       if(customers = 0, 0, total_deposits) AS current_deposits
FROM verdicts LEFT JOIN kpi_backfill ON as_of = current_run_ts

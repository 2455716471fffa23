-- uses: source_rows, delivered_customers, delivered_accounts, delivered_loans
-- uses: delivered_credit_bureau
WITH calendar AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY delivered_at) AS place
    FROM (SELECT DISTINCT source, delivered_at FROM source_rows WHERE source <> 'transactions')
),
snapshots AS (
    SELECT source, record_key, place, content
    FROM (
        SELECT 'customers' AS source, customer_id AS record_key, delivered_at,
               to_json((first_name, last_name, email, state, signup_date, segment)) AS content
        FROM delivered_customers
        UNION ALL
        SELECT 'accounts', account_id, delivered_at,
               to_json((customer_id, account_type, open_date, status, balance))
        FROM delivered_accounts
        UNION ALL
        SELECT 'loans', loan_id, delivered_at,
               to_json((customer_id, product, principal, interest_rate, origination_date,
                        term_months, outstanding_balance, days_past_due))
        FROM delivered_loans
        UNION ALL
        SELECT 'credit_bureau', customer_id || '|' || report_date, delivered_at,
               to_json((credit_score, total_debt, delinquencies_24m))
        FROM delivered_credit_bureau
    )
    JOIN calendar USING (source, delivered_at)
),
compared AS (
    SELECT source, place, earlier.content AS was, later.content AS became
    FROM snapshots AS later
    FULL JOIN (SELECT * REPLACE (place + 1 AS place) FROM snapshots) AS earlier
        USING (source, record_key, place)
)
SELECT source, delivered_at,
       count(became) FILTER (was IS NULL) AS added,
       count(*) FILTER (was <> became) AS changed,
       count(*) FILTER (was = became) AS unchanged,
       count(was) FILTER (became IS NULL) AS removed
FROM calendar LEFT JOIN compared USING (source, place)
GROUP BY source, delivered_at

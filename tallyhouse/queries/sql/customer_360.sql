-- uses: silver_customers, account_summary, activity_summary, latest_credit_report, loan_summary
-- Each input has at most one row per customer, so stacking them and collapsing is a join.
WITH facts AS (
    SELECT customer_id, max(COLUMNS(* EXCLUDE (customer_id)))
    FROM (
        SELECT *, TRUE AS is_customer FROM silver_customers
        UNION ALL BY NAME FROM account_summary
        UNION ALL BY NAME FROM activity_summary
        UNION ALL BY NAME FROM latest_credit_report
        UNION ALL BY NAME FROM loan_summary
    )
    GROUP BY customer_id
)
SELECT customer_id, first_name, last_name, state, segment, signup_date,
       ifnull(COLUMNS('accounts|total_balance|_90d'), 0),
       last_txn_ts, credit_score, delinquencies_24m,
       ifnull(COLUMNS('loan|max_days_past_due'), 0),
       ['Low', 'Medium', 'High'][1 + greatest(
           0,
           (max_days_past_due >= 30)::INTEGER + (max_days_past_due >= 90)::INTEGER,
           (credit_score < 670)::INTEGER + (credit_score < 580)::INTEGER
       )] AS risk_tier
FROM facts
WHERE is_customer

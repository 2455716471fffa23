-- uses: past_moments, delivered_customers, delivered_accounts, delivered_loans
-- uses: delivered_credit_bureau
-- Each customer's balance, exposure and tier from what had been delivered by each moment.
WITH members AS (
    SELECT DISTINCT as_of, customer_id
    FROM past_moments JOIN delivered_customers ON delivered_at <= as_of
),
balances AS (
    SELECT as_of, customer_id, sum(balance) AS held
    FROM (
        FROM past_moments JOIN delivered_accounts ON delivered_at <= as_of
        QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY as_of, account_id)
    )
    GROUP BY ALL
),
debts AS (
    SELECT as_of, customer_id, sum(outstanding_balance) AS owed, max(days_past_due) AS days
    FROM (
        FROM past_moments JOIN delivered_loans ON delivered_at <= as_of
        QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY as_of, loan_id)
    )
    GROUP BY ALL
),
scores AS (
    SELECT as_of, customer_id, arg_max(credit_score, (report_date, delivered_at)) AS score
    FROM past_moments JOIN delivered_credit_bureau ON delivered_at <= as_of
    GROUP BY ALL
)
SELECT as_of, customer_id, ifnull(held, 0) AS held, ifnull(owed, 0) AS owed,
       ['Low', 'Medium', 'High'][1 + greatest(
           0,
           (days >= 30)::INTEGER + (days >= 90)::INTEGER,
           (score < 670)::INTEGER + (score < 580)::INTEGER
       )] AS tier
FROM members
LEFT JOIN balances USING (as_of, customer_id)
LEFT JOIN debts USING (as_of, customer_id)
LEFT JOIN scores USING (as_of, customer_id)

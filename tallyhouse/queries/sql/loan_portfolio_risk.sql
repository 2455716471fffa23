-- uses: bucketed_loans, latest_credit_report
SELECT product, delinquency_bucket, loans, principal, outstanding_balance,
       (sign(rates) * (((20000 * abs(rates) + rated) // nullif(2 * rated, 0) + 5000) // 10000)
           * 0.01)::DECIMAL(6, 2) AS avg_interest_rate,
       (sign(scores) * ((2 * abs(scores) + scored) // nullif(2 * scored, 0)))::DOUBLE
           AS avg_credit_score
FROM (
    SELECT product, delinquency_bucket, count(*) AS loans,
           sum(COLUMNS(['principal', 'outstanding_balance']))::DECIMAL(28, 2),
           (100 * sum(interest_rate))::HUGEINT AS rates, count(interest_rate) AS rated,
           sum(credit_score) AS scores, count(credit_score) AS scored
    FROM bucketed_loans LEFT JOIN latest_credit_report USING (customer_id)
    WHERE is_current
    GROUP BY product, delinquency_bucket
)

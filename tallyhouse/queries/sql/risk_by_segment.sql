-- uses: customer_360
SELECT segment, risk_tier, n AS customers,
       (sign(scores) * ((2 * abs(scores) + scored) // nullif(2 * scored, 0)))::DOUBLE
           AS avg_credit_score
FROM (
    SELECT segment, risk_tier, count(*) AS n, sum(credit_score) AS scores,
           count(credit_score) AS scored
    FROM customer_360
    GROUP BY ALL
)
ORDER BY ALL NULLS FIRST

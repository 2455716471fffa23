-- uses: loan_roll_rates, bucketed_loans
WITH RECURSIVE states (bucket) AS (
    SELECT unnest(
        ['1. Current', '2. 1-29 DPD', '3. 30-59 DPD', '4. 60-89 DPD', '5. 90+ DPD', 'Gone']
    )
),
chances AS (
    SELECT from_bucket, to_bucket, moves / sum(moves) OVER (PARTITION BY from_bucket) AS chance
    FROM loan_roll_rates
    UNION ALL
    SELECT bucket, bucket, if(bucket IN (SELECT from_bucket FROM loan_roll_rates), 0, 1) FROM states
),
periods (period, bucket, expected_loans) AS (
    SELECT 0, bucket, count(loan_id)::DOUBLE
    FROM states
    LEFT JOIN (
        FROM bucketed_loans WHERE delivered_at = (SELECT max(delivered_at) FROM raw_loans)
    ) ON delinquency_bucket = bucket
    GROUP BY bucket
    UNION ALL
    SELECT period + 1, to_bucket, sum(expected_loans * chance)
    FROM periods JOIN chances ON from_bucket = bucket
    WHERE period < 12
    GROUP BY period, to_bucket
)
FROM periods

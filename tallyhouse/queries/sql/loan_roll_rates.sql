-- uses: bucketed_loans
WITH calendar AS (
    SELECT delivered_at, lead(delivered_at) OVER (ORDER BY delivered_at) AS next_at
    FROM (SELECT DISTINCT delivered_at FROM raw_loans)
),
counted AS (
    SELECT earlier.delinquency_bucket AS from_bucket,
           ifnull(later.delinquency_bucket, 'Gone') AS to_bucket,
           count(*) AS moves,
           ifnull(sum(earlier.outstanding_balance), 0)::DECIMAL(28, 2) AS outstanding_balance
    FROM bucketed_loans AS earlier
    JOIN calendar USING (delivered_at)
    LEFT JOIN bucketed_loans AS later
        ON later.loan_id = earlier.loan_id AND later.delivered_at = next_at
    WHERE next_at IS NOT NULL
    GROUP BY from_bucket, to_bucket
)
SELECT *, ((2000 * moves + sum(moves) OVER leaving) // (2 * sum(moves) OVER leaving) * 0.1)
              ::DECIMAL(16, 1) AS roll_pct
FROM counted
WINDOW leaving AS (PARTITION BY from_bucket)

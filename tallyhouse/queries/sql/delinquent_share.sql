-- uses: silver_loans
SELECT product, book * 0.01 AS loan_book, late * 0.01 AS delinquent_balance,
       (sign(late) * sign(book) * ((2000 * abs(late) + abs(book)) // nullif(2 * abs(book), 0))
           * 0.1)::DECIMAL(28, 1) AS delinquent_pct,
       worst * 0.01 AS balance_90_plus,
       (sign(worst) * sign(book) * ((2000 * abs(worst) + abs(book)) // nullif(2 * abs(book), 0))
           * 0.1)::DECIMAL(28, 1) AS pct_90_plus
FROM (
    SELECT product,
           (100 * coalesce(sum(outstanding_balance), 0))::HUGEINT AS book,
           (100 * coalesce(sum(outstanding_balance) FILTER (ifnull(days_past_due, 90) >= 30), 0))
               ::HUGEINT AS late,
           (100 * coalesce(sum(outstanding_balance) FILTER (ifnull(days_past_due, 90) >= 90), 0))
               ::HUGEINT AS worst
    FROM silver_loans
    GROUP BY product
)

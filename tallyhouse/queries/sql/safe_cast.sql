-- DuckDB would read '12.5' as an integer, so only digits with a sign are passed to it.
SELECT CASE WHEN trim(loan_id, ' ') <> '' THEN loan_id END AS loan_id,
       CASE WHEN trim(customer_id, ' ') <> '' THEN customer_id END AS customer_id,
       CASE WHEN trim(product, ' ') <> '' THEN product END AS product,
       try_cast(principal AS DECIMAL(18, 2)) AS principal,
       try_cast(interest_rate AS DECIMAL(5, 2)) AS interest_rate,
       try_cast(origination_date AS DATE) AS origination_date,
       try_cast(regexp_extract(term_months, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS term_months,
       try_cast(outstanding_balance AS DECIMAL(18, 2)) AS outstanding_balance,
       try_cast(regexp_extract(days_past_due, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS days_past_due,
       delivered_at
FROM raw_loans

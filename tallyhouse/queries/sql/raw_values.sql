-- How often each value, null included, occurs in each raw column.
SELECT source, column_name, text, count(*) AS copies
FROM (
    SELECT 'customers' AS source, * FROM raw_customers
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))
    UNION ALL
    SELECT 'accounts', * FROM raw_accounts
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))
    UNION ALL
    SELECT 'transactions', * FROM raw_transactions
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))
    UNION ALL
    SELECT 'loans', * FROM raw_loans
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))
    UNION ALL
    SELECT 'credit_bureau', * FROM raw_credit_bureau
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (delivered_at))))
)
GROUP BY ALL

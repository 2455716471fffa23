-- uses: raw_values
WITH declared (source, column_name, kind) AS (VALUES
    ('customers', 'signup_date', 'date'),
    ('accounts', 'open_date', 'date'), ('accounts', 'balance', 'money'),
    ('transactions', 'txn_ts', 'time'), ('transactions', 'amount', 'money'),
    ('loans', 'principal', 'money'), ('loans', 'interest_rate', 'rate'),
    ('loans', 'origination_date', 'date'), ('loans', 'term_months', 'whole'),
    ('loans', 'outstanding_balance', 'money'), ('loans', 'days_past_due', 'whole'),
    ('credit_bureau', 'report_date', 'date'), ('credit_bureau', 'credit_score', 'whole'),
    ('credit_bureau', 'total_debt', 'money'), ('credit_bureau', 'delinquencies_24m', 'whole')
),
judged AS (
    SELECT source, column_name, text, copies, ifnull(trim(text, ' '), '') = '' AS is_blank,
           CASE kind
               WHEN 'date' THEN try_cast(text AS DATE) IS NOT NULL
               WHEN 'time' THEN try_cast(text AS TIMESTAMP) IS NOT NULL
               WHEN 'money' THEN try_cast(text AS DECIMAL(18, 2)) IS NOT NULL
               WHEN 'rate' THEN try_cast(text AS DECIMAL(5, 2)) IS NOT NULL
               ELSE try_cast(regexp_extract(text, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) IS NOT NULL
           END AS converts
    FROM declared LEFT JOIN raw_values USING (source, column_name)
)
SELECT source, column_name,
       ifnull(sum(copies) FILTER (is_blank), 0)::BIGINT AS blank,
       ifnull(sum(copies) FILTER (converts), 0)::BIGINT AS converted,
       ifnull(sum(copies) FILTER (NOT is_blank AND NOT converts), 0)::BIGINT AS failed,
       first(text ORDER BY copies DESC, text) FILTER (NOT is_blank AND NOT converts)
           AS commonest_failure
FROM judged
GROUP BY source, column_name

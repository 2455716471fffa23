-- uses: typed_credit_bureau
-- The one valid row that each delivery has for a key.
SELECT * EXCLUDE (missing)
FROM typed_credit_bureau
WHERE missing = ''
QUALIFY row_number() OVER (
    PARTITION BY customer_id, report_date, delivered_at
    ORDER BY credit_score DESC, total_debt DESC, delinquencies_24m DESC
) = 1

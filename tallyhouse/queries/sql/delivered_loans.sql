-- uses: typed_loans
-- The one valid row that each delivery has for a key.
SELECT * EXCLUDE (missing)
FROM typed_loans
WHERE missing = ''
QUALIFY row_number() OVER (
    PARTITION BY loan_id, delivered_at
    ORDER BY customer_id DESC, product DESC, principal DESC, interest_rate DESC,
             origination_date DESC, term_months DESC, outstanding_balance DESC, days_past_due DESC
) = 1

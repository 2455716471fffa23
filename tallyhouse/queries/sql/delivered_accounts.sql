-- uses: typed_accounts
-- The one valid row that each delivery has for a key.
SELECT * EXCLUDE (missing)
FROM typed_accounts
WHERE missing = ''
QUALIFY row_number() OVER (
    PARTITION BY account_id, delivered_at
    ORDER BY customer_id DESC, account_type DESC, open_date DESC, status DESC, balance DESC
) = 1

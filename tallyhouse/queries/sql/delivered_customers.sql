-- uses: typed_customers
-- The one valid row that each delivery has for a key.
SELECT * EXCLUDE (missing)
FROM typed_customers
WHERE missing = ''
QUALIFY row_number() OVER (
    PARTITION BY customer_id, delivered_at
    ORDER BY first_name DESC, last_name DESC, email DESC, state DESC, signup_date DESC,
             segment DESC
) = 1

-- uses: delivered_customers
SELECT * EXCLUDE (delivered_at), delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY customer_id ORDER BY delivered_at) AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM delivered_customers
    QUALIFY (first_name, last_name, email, state, signup_date, segment) IS DISTINCT FROM
        lag((first_name, last_name, email, state, signup_date, segment))
            OVER (PARTITION BY customer_id ORDER BY delivered_at)
)

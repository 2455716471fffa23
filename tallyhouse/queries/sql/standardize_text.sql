SELECT CASE WHEN trim(customer_id, ' ') <> '' THEN customer_id END AS customer_id,
       nullif(trim(first_name, ' '), '') AS first_name,
       nullif(trim(last_name, ' '), '') AS last_name,
       lower(nullif(trim(email, ' '), '')) AS email,
       upper(nullif(trim(state, ' '), '')) AS state,
       CASE WHEN trim(signup_date, ' ') <> '' THEN signup_date END AS signup_date,
       CASE WHEN trim(segment, ' ') <> '' THEN segment END AS segment,
       delivered_at
FROM raw_customers

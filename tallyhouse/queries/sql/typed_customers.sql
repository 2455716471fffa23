-- uses: standardize_text
SELECT * REPLACE (try_cast(signup_date AS DATE) AS signup_date),
       concat_ws(',', if(customer_id IS NULL, 'customer_id', NULL),
                      if(email IS NULL, 'email', NULL)) AS missing
FROM standardize_text

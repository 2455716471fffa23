-- uses: safe_cast
SELECT *,
       concat_ws(',', if(loan_id IS NULL, 'loan_id', NULL),
                      if(customer_id IS NULL, 'customer_id', NULL)) AS missing
FROM safe_cast

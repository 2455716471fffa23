SELECT *,
       concat_ws(',', if(customer_id IS NULL, 'customer_id', NULL),
                      if(report_date IS NULL, 'report_date', NULL),
                      if(credit_score IS NULL, 'credit_score', NULL)) AS missing
FROM (
    SELECT CASE WHEN trim(customer_id, ' ') <> '' THEN customer_id END AS customer_id,
           try_cast(report_date AS DATE) AS report_date,
           try_cast(regexp_extract(credit_score, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)
               AS credit_score,
           try_cast(total_debt AS DECIMAL(18, 2)) AS total_debt,
           try_cast(regexp_extract(delinquencies_24m, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)
               AS delinquencies_24m,
           delivered_at
    FROM raw_credit_bureau
)

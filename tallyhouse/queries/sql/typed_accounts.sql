SELECT *,
       concat_ws(',', if(account_id IS NULL, 'account_id', NULL),
                      if(customer_id IS NULL, 'customer_id', NULL)) AS missing
FROM (
    SELECT CASE WHEN trim(account_id, ' ') <> '' THEN account_id END AS account_id,
           CASE WHEN trim(customer_id, ' ') <> '' THEN customer_id END AS customer_id,
           CASE WHEN trim(account_type, ' ') <> '' THEN account_type END AS account_type,
           try_cast(open_date AS DATE) AS open_date,
           CASE WHEN trim(status, ' ') <> '' THEN status END AS status,
           try_cast(balance AS DECIMAL(18, 2)) AS balance,
           delivered_at
    FROM raw_accounts
)

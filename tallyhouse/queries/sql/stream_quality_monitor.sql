-- uses: typed_transactions, silver_accounts
SELECT delivered_at, count(*) AS "rows",
       count(*) FILTER (missing <> '') AS rejected,
       count(*) FILTER (missing = '' AND amount < 0) AS negative_amounts,
       count(*) FILTER (missing = '' AND customer_id IS NULL) AS unknown_accounts
FROM typed_transactions LEFT JOIN silver_accounts USING (account_id)
GROUP BY delivered_at

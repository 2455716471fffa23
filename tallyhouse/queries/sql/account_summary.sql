-- uses: silver_accounts
SELECT customer_id, count(*) AS accounts, count(*) FILTER (status = 'Active') AS active_accounts,
       coalesce(sum(balance), 0)::DECIMAL(28, 2) AS total_balance
FROM silver_accounts
GROUP BY customer_id

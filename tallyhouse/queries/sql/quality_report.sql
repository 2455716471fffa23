-- uses: silver_customers, silver_transactions, orphan_rows, out_of_range_rows, customer_360
SELECT *, if(failing_rows = 0, 'PASS', 'FAIL') AS result
FROM (VALUES
    ('Silver customers have unique IDs', (SELECT count(*) FROM (
        FROM silver_customers QUALIFY row_number() OVER (PARTITION BY customer_id) > 1))),
    ('Silver transactions have unique IDs', (SELECT count(*) FROM (
        FROM silver_transactions QUALIFY row_number() OVER (PARTITION BY txn_id) > 1))),
    ('Every account belongs to a known customer',
        (SELECT count(*) FROM orphan_rows WHERE source = 'accounts')),
    ('No negative transaction amounts',
        (SELECT count(*) FROM out_of_range_rows WHERE source = 'transactions')),
    ('Credit scores between 300 and 850',
        (SELECT count(*) FROM out_of_range_rows WHERE source = 'credit_bureau')),
    ('Gold customer_360 matches Silver customer count', (SELECT count(*) FROM (
        SELECT customer_id FROM silver_customers EXCEPT ALL SELECT customer_id FROM customer_360)))
) AS outcomes ("check", failing_rows)

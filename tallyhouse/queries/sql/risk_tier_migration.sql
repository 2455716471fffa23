-- uses: past_customers, customer_360
WITH cut AS (
    SELECT greatest((SELECT max(delivered_at) FROM raw_customers),
                    (SELECT max(delivered_at) FROM raw_loans),
                    (SELECT max(delivered_at) FROM raw_credit_bureau))
),
earlier AS (FROM past_customers WHERE as_of + INTERVAL 1 MICROSECOND = (FROM cut))
SELECT ifnull(tier, 'New') AS from_tier, risk_tier AS to_tier, count(*) AS customers,
       sum(loan_outstanding) AS loan_outstanding
FROM customer_360 LEFT JOIN earlier USING (customer_id)
GROUP BY ALL

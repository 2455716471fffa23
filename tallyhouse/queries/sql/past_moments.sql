-- Each customer delivery, and the instant before the latest load of anything that sets a tier.
SELECT DISTINCT delivered_at AS as_of FROM raw_customers
UNION
SELECT max(delivered_at) - INTERVAL 1 MICROSECOND
FROM (
    SELECT delivered_at FROM raw_customers
    UNION SELECT delivered_at FROM raw_loans
    UNION SELECT delivered_at FROM raw_credit_bureau
)

-- uses: typed_customers
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY email) AS first_user
    FROM typed_customers
    WHERE missing = ''
),
links AS (
    SELECT customer_id AS one, first_user AS other FROM addresses
    UNION
    SELECT first_user, customer_id FROM addresses
),
reached (origin, customer_id) AS (
    SELECT first_user, first_user FROM addresses
    UNION
    SELECT origin, other FROM reached JOIN links ON one = customer_id WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)

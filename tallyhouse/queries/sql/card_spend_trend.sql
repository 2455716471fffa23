-- uses: monthly_spend
WITH card AS (
    SELECT month, spend, (100 * spend)::HUGEINT AS cents FROM monthly_spend WHERE channel = 'card'
)
SELECT this.month::DATE AS month, this.spend, prior.spend AS previous_spend,
       (sign(this.cents - prior.cents) * sign(prior.cents)
           * ((2000 * abs(this.cents - prior.cents) + abs(prior.cents))
               // nullif(2 * abs(prior.cents), 0))
           * 0.1)::DECIMAL(28, 1) AS change_pct
FROM card AS this LEFT JOIN card AS prior ON prior.month + INTERVAL 1 MONTH = this.month
ORDER BY month

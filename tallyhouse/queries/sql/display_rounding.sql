-- uses: daily_transactions
SELECT * REPLACE (round(avg_ticket, 2)::DECIMAL(28, 2) AS avg_ticket,
                  round(decline_rate_pct, 1)::DECIMAL(16, 1) AS decline_rate_pct)
FROM daily_transactions

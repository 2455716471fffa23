-- uses: customer_360, high_risk_by_segment, delinquent_share, daily_transactions
SELECT *, round(100 * value / nullif(sum(value) OVER (PARTITION BY metric), 0), 1)::DECIMAL(34, 1)
              AS share_pct
FROM (
    SELECT 'deposits' AS metric, 'segment' AS dimension, segment AS member,
           sum(total_balance) AS value
    FROM customer_360 GROUP BY segment
    UNION ALL
    SELECT 'high_risk_customers', 'segment', segment, high_risk_customers FROM high_risk_by_segment
    UNION ALL
    SELECT 'loan_book', 'product', product, loan_book FROM delinquent_share
    UNION ALL
    SELECT 'delinquent_balance', 'product', product, delinquent_balance FROM delinquent_share
    UNION ALL
    SELECT 'spend', 'channel', channel, coalesce(sum(posted_amount) FILTER (txn_type = 'debit'), 0)
    FROM daily_transactions GROUP BY channel
)
ORDER BY metric, value DESC, member NULLS FIRST

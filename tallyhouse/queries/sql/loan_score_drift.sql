-- uses: bucketed_loans, silver_credit_bureau, latest_credit_report
SELECT *, latest_score::BIGINT - origination_score AS score_change
FROM (
    SELECT loan_id, customer_id, product, outstanding_balance, delinquency_bucket,
           (SELECT arg_max(r.credit_score, r.report_date) FROM silver_credit_bureau AS r
            WHERE r.customer_id = l.customer_id AND r.report_date <= l.origination_date)
               AS origination_score,
           credit_score AS latest_score
    FROM bucketed_loans AS l LEFT JOIN latest_credit_report USING (customer_id)
    WHERE is_current
)

-- uses: delivered_loans
-- The loans of each delivery with their delinquency bucket; is_current marks the silver rows.
SELECT *,
       ['1. Current', '2. 1-29 DPD', '3. 30-59 DPD', '4. 60-89 DPD', '5. 90+ DPD'][
           if(days_past_due = 0, 1, 2 + least(3, greatest(0, ifnull(days_past_due, 90)) // 30))
       ] AS delinquency_bucket,
       delivered_at = max(delivered_at) OVER (PARTITION BY loan_id) AS is_current
FROM delivered_loans

-- uses: source_rows
SELECT source, delivered_at, 'missing: ' || missing AS reject_reason, rejected, delivery_rows,
       ((2000 * rejected + delivery_rows) // (2 * delivery_rows) * 0.1)::DECIMAL(16, 1)
           AS rejected_pct
FROM (SELECT source, delivered_at, missing, count(*) AS rejected FROM source_rows GROUP BY ALL)
JOIN (SELECT source, delivered_at, count(*) AS delivery_rows FROM source_rows GROUP BY ALL)
    USING (source, delivered_at)
WHERE missing <> ''

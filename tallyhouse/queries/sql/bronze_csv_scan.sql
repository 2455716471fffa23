-- uses: payment_lines
SELECT fields[list_position(header, 'txn_id')] AS txn_id,
       fields[list_position(header, 'account_id')] AS account_id,
       fields[list_position(header, 'txn_ts')] AS txn_ts,
       fields[list_position(header, 'amount')] AS amount,
       fields[list_position(header, 'txn_type')] AS txn_type,
       fields[list_position(header, 'channel')] AS channel,
       fields[list_position(header, 'merchant_category')] AS merchant_category,
       fields[list_position(header, 'status')] AS status,
       file_id || '.csv' AS _source_file, 'payments' AS _source_system, delivered_at AS _ingest_ts
FROM payment_lines
WHERE line_number > 1

SELECT * EXCLUDE (line_no)
FROM delivered_transactions
WHERE transaction_dt > coalesce((SELECT max(transaction_dt) FROM staged), '-infinity')

FROM stg_transactions WHERE status = 'done'

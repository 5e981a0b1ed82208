FROM stg_transactions

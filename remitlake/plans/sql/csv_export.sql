SELECT nullif(COLUMNS(* EXCLUDE (amount, transaction_dt)), ''), amount, transaction_dt
FROM stg_transactions

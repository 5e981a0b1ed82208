SELECT 'transactions' AS table_name, left(CAST(max(transaction_dt) AS VARCHAR), 19) AS mark
FROM stg_transactions
UNION ALL
SELECT 'currencies', left(CAST(max(date_update) AS VARCHAR), 19) FROM stg_currencies

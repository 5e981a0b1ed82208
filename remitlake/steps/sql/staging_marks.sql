SELECT 'transactions' AS table_name, max(transaction_dt) AS mark FROM stg_transactions
UNION ALL
SELECT 'currencies', max(date_update) FROM stg_currencies

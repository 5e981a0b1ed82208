SELECT date_update, currency_from, avg_transactions_per_account FROM metrics

SELECT * EXCLUDE (delivery_date), delivery_date FROM loaded_transactions

SELECT delivery_date FROM transaction_lines EXCEPT SELECT delivery_date FROM loaded_transactions

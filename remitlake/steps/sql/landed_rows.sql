FROM delivered_transactions

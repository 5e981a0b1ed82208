SELECT * EXCLUDE (delivery_date, object_key, line_no) FROM delivered_transactions

SELECT * EXCLUDE (delivery_date, object_key, line_no), delivery_date, object_key
FROM delivered_transactions

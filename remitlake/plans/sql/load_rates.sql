SELECT * EXCLUDE (delivery_date) FROM loaded_rates

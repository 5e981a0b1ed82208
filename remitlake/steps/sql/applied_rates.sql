SELECT operation_id, day, currency_code, rate FROM priced

SELECT operation_id, day, currency_code, size FROM priced

SELECT operation_id, day, currency_code, dollars FROM priced

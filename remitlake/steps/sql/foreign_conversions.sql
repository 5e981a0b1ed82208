SELECT operation_id, day, currency_code, amount, rate, dollars FROM priced WHERE NOT is_base
